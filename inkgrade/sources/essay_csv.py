"""Parse uploaded essay CSV files and validate each record.

Spark's CSV reader does not number records or report why one is malformed, and it cannot parse
file contents stored in a column. Uploads are therefore split into records and then fields by two
non-backtracking regular expressions. Records are repartitioned between the two steps, so that a
very large upload is not parsed and written by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions import csv_fields, text
from inkgrade.functions.sql import Sql, literal_array
from inkgrade.sources.schemas import ESSAY, SCORES
from inkgrade.sources.tables import require_path

_SCORE_PATTERN = r"\A(?:[+-]?[0-9]++(?:\.[0-9]++)?)?\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_VALID_HEADERS = ([*ESSAY], [*ESSAY, *SCORES])


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file: ``file_id`` (a hash of the path), ``file_name`` and ``content``."""
    require_path(spark, path)
    return select(
        spark.read.text(path, wholetext=True),
        file_id="xxhash64(_metadata.file_path)",
        file_name="_metadata.file_name",
        content="value",
    )


def _split_records(uploads: DataFrame) -> DataFrame:
    """Explode uploads into data records, with the header's column count as ``width``.

    ``width`` is null if the header is not recognised.
    """
    records_expr = csv_fields.records(text.without("content", _BYTE_ORDER_MARK))
    files = select(
        uploads, "file_id", records=f"filter({records_expr}, line -> line != '')"
    )
    files = extend(files, header=csv_fields.values("get(records, 0)"))
    valid_headers = ", ".join(map(literal_array, _VALID_HEADERS))
    files = extend(files, width=f"if(header IN ({valid_headers}), size(header), NULL)")
    explode_expr = "posexplode_outer(records) AS (record_no, record)"
    return files.selectExpr("file_id", "width", explode_expr).filter("record_no > 0")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse and validate uploads, returning one row per record.

    Valid records have the essay and its scores; rejected ones have a ``reason`` and the raw text.
    ``graded`` indicates whether the record's file has score columns.
    """
    records = _split_records(uploads).repartition("file_id", "record_no")
    records = extend(records, raw=csv_fields.split_raw_fields("record"))
    records = extend(records, fields=csv_fields.unquote_fields("raw"))
    has_invalid_score = f"exists(slice(fields, 3, {len(SCORES)}), f -> NOT {text.has_match('f', _SCORE_PATTERN)})"
    reason = f"""CASE
        WHEN width IS NULL THEN 'unknown header'
        WHEN {csv_fields.has_unclosed_quote("element_at(raw, -1)")} THEN 'unclosed quote'
        WHEN size(fields) != width THEN 'wrong number of fields'
        WHEN fields[0] = '' THEN 'empty text_id'
        WHEN {has_invalid_score} THEN 'score is not a number'
    END"""

    def get_field(index: int) -> Sql:
        return f"if(reason IS NULL, nullif(get(fields, {index}), ''), NULL)"

    return select(
        extend(records, reason=reason),
        "file_id",
        "record_no",
        accepted="reason IS NULL",
        text_id=get_field(0),
        full_text=get_field(1),
        **{
            score: f"double({get_field(index)})"
            for index, score in enumerate(SCORES, start=2)
        },
        graded=f"width > {len(ESSAY)}",
        reason="reason",
        record="if(reason IS NULL, NULL, record)",
    )


def split_valid_and_rejected(records: DataFrame) -> dict[str, DataFrame]:
    """Split parsed records into the ``essays`` and ``quarantine`` output tables."""
    key_cols = ("file_id", "record_no")
    return {
        "essays": select(
            records.filter("accepted"), *key_cols, "graded", *ESSAY, *SCORES
        ),
        "quarantine": select(
            records.filter("NOT accepted"), *key_cols, "reason", "record"
        ),
    }


def summarise_uploads(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Count accepted, rejected and fully scored records per file, including empty files."""
    is_fully_scored = " AND ".join(f"{score} IS NOT NULL" for score in SCORES)
    counts = aggregate(
        records,
        "file_id",
        n_accepted="count_if(accepted)",
        n_rejected="count_if(NOT accepted)",
        n_scored=f"count_if({is_fully_scored})",
    )
    return (
        select(uploads, "file_id", "file_name")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
