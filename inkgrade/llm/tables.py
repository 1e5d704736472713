"""Corpus table schemas, loading, and selection of trusted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import select
from inkgrade.llm.joins import semi_join
from inkgrade.sources.tables import read_validated, table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table from ``data_dir`` with its declared schema."""
    return read_validated(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return select(docs, doc_id="bigint(doc_id)", text="coalesce(text, '')")


def trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labeled good quality and not labeled toxic."""
    return semi_join(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
    )
