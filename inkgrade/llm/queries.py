"""Predefined corpus queries, each applying one operator to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select
from inkgrade.functions.numbers import is_finite
from inkgrade.functions.sql import literal, literal_array
from inkgrade.llm import packing, pii, quality_rules, tables, web_pages
from inkgrade.llm.bpe import ByteBpe
from inkgrade.llm.embedding_dedup import find_duplicate_vectors
from inkgrade.llm.language_id import identify_languages
from inkgrade.llm.language_model import TrigramLanguageModel
from inkgrade.llm.order_minhash import cluster_near_duplicates
from inkgrade.llm.perplexity_filter import filter_by_perplexity
from inkgrade.llm.pii_labelers import EXACT_DETECTORS
from inkgrade.llm.staging import staging
from inkgrade.llm.token_alignment import (
    LINK_DTYPE,
    align_tokens,
    count_links,
    score_links,
)
from inkgrade.llm.token_counts import TokenCountCache
from inkgrade.llm.token_files import write_token_files
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE, tokenize, resolve_tokenizer_path
from inkgrade.llm.whitening import Whitening
from inkgrade.session import make_temp_path, materialize

EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
WHITENED_COMPONENTS = 16
# Scale and zero point used to quantize embeddings to integers before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000

_N_TOKENS = f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both results."""
    codec = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return select(
        codec.round_trip(tables.load(spark, data_dir, "documents")),
        "doc_id",
        n_tokens=_N_TOKENS,
        ids_sha256="sha2(ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its near-duplicate cluster."""
    return find_duplicate_vectors(tables.load(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the exact-detector spans."""
    docs = tables.texts(tables.load(spark, data_dir, "documents"))
    exact_spans = "filter(spans, span -> NOT span.added)"
    counts = {
        f"n_{detector.kind}": f"bigint(size(filter({exact_spans}, span -> span.kind = '{detector.kind}')))"
        for detector in EXACT_DETECTORS
    }
    return select(
        pii.find_spans(docs, pii.SpanClassifier.fit(docs)),
        "doc_id",
        **counts,
        base_sha256=f"sha2({pii.listed(exact_spans)}, 256)",
        spans=pii.listed("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to trusted documents and filter flags."""
    docs = tables.texts(tables.load(spark, data_dir, "documents"))
    trusted = tables.trusted(docs, tables.load(spark, data_dir, "labels"))
    model = quality_rules.LikelihoodRatioModel.fit(docs, trusted)
    return quality_rules.apply_quality_rules(docs, model).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that have a word-level edit similarity of at least 0.8."""
    return cluster_near_duplicates(tables.load(spark, data_dir, "documents"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model fit on trusted documents, and apply the filter per language."""
    docs = tables.load(spark, data_dir, "documents")
    return filter_by_perplexity(
        docs, tables.trusted(docs, tables.load(spark, data_dir, "labels"))
    )


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token files, and checksum what is read back."""
    files = write_token_files(
        tables.load(spark, data_dir, "documents"),
        f"{work_dir}/tokens" if work_dir else make_temp_path(spark, "tokens"),
        resolve_tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    return select(
        files.read(), "doc_id", "start", n_tokens=_N_TOKENS, ids_crc32="crc32(ids)"
    )


def sum_of_squares_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return each chunk's placement."""
    docs = tables.load(spark, data_dir, "documents")
    tokens = tokenize(docs, resolve_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)
    chunks = packing.split_documents(tokens, SEQUENCE_LENGTH)
    chunks = select(
        chunks, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)"
    )
    return packing.pack_pieces(chunks, SEQUENCE_LENGTH)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page (by ``page_id``) and document (by ``doc_id``).

    The text model is cross-fitted on the document labels, so no prediction uses the document's own
    label. Pages also use their markup and URL as features, and a document's source acts as its host.
    """
    docs, pages = (
        tables.load(spark, data_dir, name) for name in ("documents", "pages")
    )
    pages = select(
        pages,
        "page_id",
        text=web_pages.PAGE_TEXT,
        host=web_pages.HOST,
        declared=web_pages.DECLARED_LANGUAGE,
    )
    features = select(docs, "doc_id", "text", host="source")
    features = features.unionByName(pages, allowMissingColumns=True)
    model = TrigramLanguageModel.fit(docs, cross_fitted=True)
    metadata_columns = features.drop("text").columns
    return identify_languages(
        features, model, host="host", declared="declared", only=metadata_columns
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, reusing counts cached in the same ``work_dir``."""
    path = (
        f"{work_dir}/token_counts"
        if work_dir
        else make_temp_path(spark, "token-counts")
    )
    cache = TokenCountCache(spark, path, resolve_tokenizer_path(PACKING_TOKENIZER))
    counts = cache.count(tables.load(spark, data_dir, "documents")).drop("cached")
    return extend(counts, over_limit=f"n_tokens > {SEQUENCE_LENGTH}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to integers and return its leading whitened components.

    ``deviation`` is the exact squared distance from the mean of the ``n`` distinct vectors, times
    ``n`` squared. It is null on 64-bit overflow, and a vector is dropped if any of its entries
    does not fit in 64 bits.
    """
    quantized = f"try_add(floor({GRID_STEPS} * double(c)), {GRID_ORIGIN})"
    in_range = (
        f"{is_finite('c')} AND abs({GRID_STEPS} * double(c)) < {literal(2.0**63)}"
    )
    vectors = tables.load(spark, data_dir, "embeddings")
    vectors = select(
        vectors,
        "vec_id",
        x=f"transform(embedding, c -> if({in_range}, {quantized}, NULL))",
    )
    model = Whitening.fit(vectors, "x", WHITENED_COMPONENTS)

    sums = f"try_cast({literal_array(model.sums)} AS ARRAY<BIGINT>)"
    scaled_diffs = f"zip_with(x, {sums}, (v, total) -> try_subtract(try_multiply({model.n}, v), total))"
    deviation = f"aggregate({scaled_diffs}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    whitened = model.transform(
        extend(vectors, deviation=deviation), "vec_id", "deviation", vector="x"
    )
    return select(
        whitened.selectExpr(
            "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
        ),
        "vec_id",
        component="place + 1",
        n=f"bigint({model.n})",
        deviation="deviation",
        whitened="whitened",
        explained=f"CAST({literal_array(model.explained)} AS ARRAY<DOUBLE>)[place]",
        identity_error=literal(model.identity_error),
    )


def cross_tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    tokenizer_paths = resolve_tokenizer_path(PACKING_TOKENIZER), resolve_tokenizer_path(
        "piece_bpe_32k.model"
    )
    aligned = align_tokens(tables.load(spark, data_dir, "documents"), *tokenizer_paths)
    hashed = extend(aligned, groups_sha256="if(groups = '', '', sha2(groups, 256))")
    count_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    with staging(spark, "token-links") as materializer:
        doc_links = materializer(hashed.drop("groups"))
        doc_links = extend(
            doc_links, n_links=f"octet_length(links) div {LINK_DTYPE.itemsize}"
        )
        # Tokens are never empty, so a group ends in exactly one link.
        scored = extend(
            score_links(doc_links, count_links(doc_links)), n_groups="n_links"
        )
        return materialize(
            select(scored, "doc_id", *count_columns, "groups_sha256"), "token-alignment"
        )
