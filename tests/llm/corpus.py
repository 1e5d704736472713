"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "it's we'll they've 'S ''s  two  spaces \n x",
    "no-break  space   \n\u0085 \x1c \x1f end　 ",
    "Ünïcödé é ́ ΣΊΣΥΦΟΣ. İstanbul 日本語のテキスト 😀👍🏽 ١٢٣",
    "a <|endoftext|> b.<|startoftext|>, c\x00d",
    "3.14,15 a.b,c... x,,y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id ids row kept score spans start offset length digest bucket words host language "
    "sequence_id copies file _key _salt _metadata w x"
).split()


def generate_words(
    seed: int, n_words: int, syllables: str = "ka to mi ren sul ba ne or"
) -> list[str]:
    """Generate words in a synthetic language where shorter words are more frequent."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(n_words)
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns
    ]
    return rows.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def make_edge_case_rows(
    long_text_words: int = 6000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a long text, duplicate rows, an id with two texts and null ids."""
    long_text = " ".join(generate_words(1, long_text_words))
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text]))
    return [
        *rows,
        rows[4],
        rows[-1],
        (5, "another text"),
        (None, "no id"),
        (None, long_text),
    ]


def to_row_counter(rows: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in rows.columns)))


def run_sql(sql: str, docs: DataFrame) -> Counter:
    """Run ``sql`` in DuckDB with ``docs`` registered as ``documents``; return a Counter of rows."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return Counter(connection.execute(sql).fetchall())


def plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(rows: DataFrame) -> bool:
    return any(keyword in plan(rows) for keyword in ("Python", "Pandas", "Arrow"))


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
