"""Read input tables, ingest essay CSV files and write the predictions file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, select
from inkgrade.functions.sql import column
from inkgrade.session import run_concurrently
from inkgrade.sources import store
from inkgrade.sources.large_csv import ParsedRecords, read_records
from inkgrade.sources.schemas import TABLES, Schema

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingInputError(Exception):
    """Raised when a required file, column or saved model is missing."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` unless ``path`` exists."""
    if not store.exists(spark, path):
        raise MissingInputError(f"input not found: {path}")


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Load ``columns`` (default: all) of a table in the data directory, without deduplicating."""
    schema = {field: TABLES[name][field] for field in columns or TABLES[name]}
    return read_validated(spark, table_path(data_dir, name), schema)


def _resolve_schema(
    path: str, actual_cols: Sequence[str], needed: Schema, optional: Schema | None
) -> Schema:
    if missing := [name for name in needed if name not in actual_cols]:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}")
    return needed | {
        name: dtype for name, dtype in (optional or {}).items() if name in actual_cols
    }


def _read_csv_records(
    spark: SparkSession, path: str, needed: Schema, optional: Schema | None, **how
) -> ParsedRecords:
    require_path(spark, path)
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    return read_records(
        spark, path, header, _resolve_schema(path, header, needed, optional), **how
    )


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def read_csv(
    spark: SparkSession,
    path: str,
    needed: Schema,
    optional: Schema | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the requested columns from CSV files that share a header.

    Adds ``file_name`` and a 1-based ``record_no``. Each file is read in parallel, even with
    multiline fields; see ``large_csv``.
    """
    return _read_csv_records(
        spark, path, needed, optional, split_bytes=split_bytes
    ).accepted


def read_validated(
    spark: SparkSession, path: str, needed: Schema, optional: Schema | None = None
) -> DataFrame:
    """Read the ``needed`` columns, and any ``optional`` ones present, from CSV or Parquet.

    Column names are validated first, because Spark would fill a missing declared column with
    nulls. Paths ending in ``.csv`` are read as CSV, where a malformed record fails the job.
    """
    if path.rstrip("/").endswith(".csv"):
        records = read_csv(spark, path, needed, optional)
        schema = needed | (optional or {})
        return select(records, *(name for name in records.columns if name in schema))
    require_path(spark, path)
    df = spark.read.parquet(path)
    schema = _resolve_schema(path, df.columns, needed, optional)
    return select(
        df, **{name: f"CAST({column(name)} AS {schema[name]})" for name in schema}
    )


def ingest_csv(
    spark: SparkSession,
    paths: Sequence[str],
    output_path: str,
    needed: Schema,
    optional: Schema | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Replace the Parquet table at ``output_path`` with the numbered records of several CSV inputs.

    Each input has its own header. An ``optional`` column that only some inputs have is null for
    the others.
    """
    read_input = partial(
        read_csv, spark, needed=needed, optional=optional, split_bytes=split_bytes
    )
    return store.publish(
        _union_by_name(run_concurrently(spark, read_input, paths)), output_path
    )


def ingest_with_quarantine(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    needed: Schema,
    optional: Schema | None = None,
    split_bytes: int | None = None,
) -> dict[str, DataFrame]:
    """Like ``ingest_csv``, but quarantine malformed records instead of failing the job.

    Atomically replaces three tables in ``output_dir``: ``records``; ``quarantine``, with each
    malformed record's number, problem and raw text; and ``ledger``, with record counts per file and
    problem, where the problem is null for accepted records.
    """
    read_options = {
        "needed": needed,
        "optional": optional,
        "split_bytes": split_bytes,
        "strict": False,
    }
    parsed_inputs = run_concurrently(
        spark, partial(_read_csv_records, spark, **read_options), paths
    )
    accepted, rejected = map(_union_by_name, zip(*parsed_inputs, strict=True))
    record_statuses = _union_by_name(
        [rejected.select("file_name", "problem"), accepted.select("file_name")]
    )
    record_counts = aggregate(
        record_statuses, "file_name", "problem", n_records="count(*)"
    )
    tables = {"records": accepted, "quarantine": rejected, "ledger": record_counts}
    return store.publish_together(spark, tables, output_dir)


def publish_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV output at ``path`` and return its directory. Each part file has a header."""
    with store.new_version(df.sparkSession, path) as version_dir:
        df.write.options(**CSV_OPTIONS).csv(version_dir)
    return version_dir
