"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the materialized output of the previous one, so losing an executor recomputes at
most part of one stage. Null and duplicate handling follows the underlying operators: null and blank
texts fail the quality rules, and duplicate rows are removed by deduplication, which keeps the lowest
id among identical texts. Documents with a tie between languages are dropped as ambiguous. Very long
texts are evaluated in full and split only during packing. Extra columns are dropped, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select
from inkgrade.llm import order_minhash, packing, pii, quality_rules, tables
from inkgrade.llm.language_id import identify_languages
from inkgrade.llm.language_model import UNDETERMINED, TrigramLanguageModel
from inkgrade.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, SEQUENCE_LENGTH
from inkgrade.llm.tokenizing import tokenize, resolve_tokenizer_path
from inkgrade.session import build_session, materialize
from inkgrade.sources.store import publish


def _select_document_columns(df: DataFrame) -> DataFrame:
    return select(df, *tables.TABLE_SCHEMAS["documents"])


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and resemble those marked good in ``labels``."""
    docs = _select_document_columns(docs)
    trusted_df = tables.trusted(docs, tables.load(spark, sf_dir, "labels"))
    model = quality_rules.LikelihoodRatioModel.fit(docs, trusted_df)
    return _select_document_columns(
        quality_rules.apply_quality_rules(docs, model).filter("kept")
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified, and set ``lang`` to the prediction.

    The model is cross-fitted on the documents that have a ``lang``, so no prediction uses the
    document's own label. If no document is labelled, all documents pass through unfiltered.
    """
    docs = _select_document_columns(docs)
    model = TrigramLanguageModel.fit(docs, cross_fitted=True)
    if model.languages == (UNDETERMINED,):
        return docs
    predictions_df = identify_languages(docs, model, host="source")
    return _select_document_columns(
        extend(predictions_df.filter("kept"), lang="language")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    docs = _select_document_columns(docs)
    return order_minhash.drop_duplicates(
        docs, order_minhash.cluster_near_duplicates(docs)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted texts."""
    docs = _select_document_columns(docs)
    redacted_df = pii.redact(pii.find_spans(docs, pii.SpanClassifier.fit(docs)))
    return _select_document_columns(
        extend(redacted_df, n_chars="if(size(spans) > 0, length(text), n_chars)")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence id and offset.

    Texts are tokenised twice, once for the lengths and once for the ids, to avoid storing
    intermediate token ids on disk.
    """
    tokens_df = tokenize(docs, resolve_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)
    pieces_df = packing.split_documents(tokens_df, SEQUENCE_LENGTH)
    pieces_df = extend(pieces_df, key="concat_ws(':', doc_id, piece, md5(ids))")
    assignments_df = packing.pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)
    packed_df = (
        pieces_df.select("key", "ids")
        .dropDuplicates(["key"])
        .join(assignments_df, "key")
    )
    piece_cols = ("doc_id", "piece", "start", "length", "ids")
    return select(
        packed_df,
        *piece_cols,
        ids_crc32="crc32(ids)",
        sequence_id="sequence_id",
        offset="offset",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each result as Parquet."""
    df = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    placed = run(build_session(), arguments.data_dir)
    publish(packing.assemble_sequences(placed), arguments.output_dir)
