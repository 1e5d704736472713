"""Exact and approximate corpus-wide counts of words and n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select, top_k_rows
from inkgrade.functions import sequences, text
from inkgrade.functions.sql import Sql, literal
from inkgrade.functions.text import ESSAY_TEXT
from inkgrade.operators.gram_blocks import count_grams
from inkgrade.operators.phrases import PhraseLists

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

_TERM_COUNTS_SCHEMA = pa.schema([("term", pa.large_string()), ("count", pa.int64())])
_TASK_COUNTS_SCHEMA = pa.schema(
    [("n", pa.int32()), ("term", pa.string()), ("count", pa.int64())]
)


def _explode_token_windows(
    df: DataFrame, sizes: Sequence[int], *keep_cols: str
) -> tuple[DataFrame, list[str]]:
    """Explode ``tokens`` into sliding windows; return the DataFrame and its token column names."""
    token_cols = [f"token_{k}" for k in range(max(sizes))]
    windows = f"inline_outer({sequences.sliding_windows('tokens', len(token_cols))})"
    return (
        df.selectExpr(*keep_cols, f"{windows} AS ({', '.join(token_cols)})"),
        token_cols,
    )


def ngram_counts(essays: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return each n-gram's size ``n``, occurrence count and document frequency."""
    counts = count_grams(essays, text.phrase_words(ESSAY_TEXT), sizes).filter(
        "term != ''"
    )
    n = "1 + octet_length(term) - octet_length(replace(term, ' '))"
    return counts.selectExpr(f"{n} AS n", "term AS gram", "occurrences", "n_essays")


def top_words(
    essays: DataFrame, bands: dict[str, Sql], lists: PhraseLists, k: int
) -> DataFrame:
    """Return the ``k`` most frequent words in each band, excluding stop words."""
    labels = ", ".join(
        f"if({cond}, {literal(band)}, NULL)" for band, cond in bands.items()
    )
    banded = select(
        essays, "full_text", band=f"explode(array_compact(array({labels})))"
    )
    words = select(
        banded, "band", word=f"explode({text.extract_report_words(ESSAY_TEXT)})"
    )
    counts = lists.without_stop_words(
        aggregate(words, "band", "word", n="count(*)"), "word"
    )
    return select(
        top_k_rows(counts, "n DESC, word", k, per="band"),
        "band",
        "word",
        "rank_no",
        "n",
    )


def vocabulary_sizes(
    essays: DataFrame, group_col: str, sizes: Sequence[int]
) -> DataFrame:
    """Count term occurrences and estimate distinct terms, per ``group_col`` and corpus-wide.

    Tasks build HyperLogLog sketches of a few kilobytes, and only those are shuffled. The corpus
    estimate is the union of the per-group sketches, so the text is scanned once.
    """
    tokens = select(essays, group_col, tokens=text.extract_term_tokens(ESSAY_TEXT))
    windows, token_cols = _explode_token_windows(tokens, sizes, group_col)
    hashes = {
        f"h{n}": f"if({token_cols[n - 1]} IS NULL, NULL, xxhash64({', '.join(token_cols[:n])}))"
        for n in sizes
    }
    terms = select(windows, group_col, **hashes)
    sketch_exprs = ", ".join(
        f"({n}, count(h{n}), hll_sketch_agg(h{n}, {_HLL_LOG_REGISTERS}))" for n in sizes
    )
    sketches = aggregate(
        terms, group_col, per_size=f"array({sketch_exprs})"
    ).selectExpr(group_col, "inline(per_size) AS (n, occurrences, sketch)")
    rollup_input = extend(sketches, whole_corpus="explode(array(false, true))")
    return aggregate(
        extend(rollup_input, **{group_col: f"if(whole_corpus, NULL, {group_col})"}),
        "whole_corpus",
        group_col,
        "n",
        occurrences="sum(occurrences)",
        distinct_terms="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def _extract_batch_ngrams(tokens: pa.ListArray, n: int) -> pa.Array:
    flat = tokens.flatten().cast(pa.large_string())
    essay_idx = pc.list_parent_indices(tokens)
    length = max(len(flat) - n + 1, 0)
    shifted = [flat.slice(min(k, len(flat)), length) for k in range(n)]
    within_essay = pc.equal(
        essay_idx.slice(0, length), essay_idx.slice(len(flat) - length, length)
    )
    ngrams = pc.binary_join_element_wise(*shifted, pa.scalar(" ", pa.large_string()))
    return ngrams.filter(within_essay)


def _add_to_summary(summary: pa.Table, terms: pa.Array, capacity: int) -> pa.Table:
    """Merge terms into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012)."""
    new_counts = pa.Table.from_arrays(
        pc.value_counts(terms).flatten(), schema=_TERM_COUNTS_SCHEMA
    )
    grouped = pa.concat_tables([summary, new_counts]).group_by(
        "term", use_threads=False
    )
    merged = grouped.aggregate([("count", "sum")]).sort_by(
        [("count_sum", "descending")]
    )
    terms = merged["term"]
    counts = merged["count_sum"]
    if len(counts) > capacity:
        terms = terms[:capacity]
        counts = pc.subtract(counts[:capacity], counts[capacity])
    return pa.Table.from_arrays([terms, counts], schema=_TERM_COUNTS_SCHEMA)


def frequent_terms(
    essays: DataFrame, sizes: Sequence[int], k: int, error: float
) -> DataFrame:
    """Return the top ``k`` terms per ``n``, with counts accurate to within ``error * total``.

    Each task keeps a bounded summary, so the shuffle size does not grow with the number of
    distinct terms. Each task also emits its exact total as a row with a null term.
    """
    capacity = max(k, 2 * math.ceil(1 / error))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = dict.fromkeys(sizes, _TERM_COUNTS_SCHEMA.empty_table())
        totals = dict.fromkeys(sizes, 0)
        for batch in batches:
            for n in sizes:
                terms = _extract_batch_ngrams(batch["tokens"], n)
                totals[n] += len(terms)
                summaries[n] = _add_to_summary(summaries[n], terms, capacity)
        for n in sizes:
            total_row = pa.table([[None], [totals[n]]], schema=_TERM_COUNTS_SCHEMA)
            table = pa.concat_tables([summaries[n], total_row])
            table = table.add_column(0, "n", pa.repeat(n, len(table)))
            yield from table.cast(_TASK_COUNTS_SCHEMA).to_batches()

    tokens = select(essays, tokens=text.extract_term_tokens(ESSAY_TEXT))
    partial_counts = tokens.mapInArrow(
        summarise_partition, "n int, term string, count bigint"
    )
    counts = aggregate(partial_counts, "n", "term", estimate="sum(count)")
    top_terms = top_k_rows(counts, "estimate DESC, term NULLS FIRST", k + 1, per="n")
    top_terms = extend(top_terms, total="max(estimate) OVER (PARTITION BY n)")
    return select(top_terms.filter("rank_no > 1"), "n", "term", "estimate", "total")
