"""Helpers for comparing results with DuckDB queries or expected rows, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkgrade.sources.schemas import TABLES


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_essays_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create an essays DataFrame, using each text's index as its ``text_id``."""
    rows = ((str(index), text) for index, text in enumerate(texts))
    return table(spark, "text_id string, full_text string", *rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _assert_same_column(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} differs in its nulls"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        actual_values, expected_values = (
            array.to_numpy(zero_copy_only=False) for array in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    The non-float, non-list columns are the sort key, so they must uniquely identify each row.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    for name in actual.column_names:
        _assert_same_column(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )
