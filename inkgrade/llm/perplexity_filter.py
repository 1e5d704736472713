"""Filter documents by per-language perplexity quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql
from inkgrade.llm.kneser_ney import KneserNeyModel
from inkgrade.operators.lookup import LookupTable
from inkgrade.session import materialize

# Quantiles use a log-perplexity histogram of all documents; each bin is a 0.1% step in perplexity.
_BINS_PER_NAT = 1000
# Split on a hash of the text so that exact duplicates land in the same split.
_IS_HELD_OUT: Sql = "pmod(xxhash64(coalesce(text, '')), 10) = 0"


def _quantile_bin(count_col: str, quantile: float) -> Sql:
    return f"min(bin) FILTER (WHERE {count_col}_so_far >= {quantile}D * {count_col}_total AND {count_col} > 0)"


def apply_thresholds(
    scored: DataFrame, corpus_quantile: float, trusted_quantile: float
) -> DataFrame:
    """Add ``tier``, ``threshold`` and ``kept`` to rows with ``lang``, ``perplexity``, ``held_out``.

    A language's threshold is the higher of two quantiles: one over all its documents and one over
    its held-out trusted documents. A clean corpus therefore loses few documents, and no language
    loses more than ``1 - corpus_quantile``. ``tier`` is the perplexity tercile within the language.
    """
    scored = extend(
        scored, bin=f"ceil({_BINS_PER_NAT} * ln(perplexity))", language="array(lang)"
    )
    histogram = aggregate(
        scored.filter("bin IS NOT NULL"),
        "language",
        "bin",
        n="count(*)",
        held="count_if(held_out)",
    )
    histogram = extend(
        histogram,
        **{
            f"{col}_so_far": f"sum({col}) OVER (PARTITION BY language ORDER BY bin)"
            for col in ("n", "held")
        },
        **{
            f"{col}_total": f"sum({col}) OVER (PARTITION BY language)"
            for col in ("n", "held")
        },
    )
    cutoffs = aggregate(
        histogram,
        "language",
        head=_quantile_bin("n", 1 / 3),
        middle=_quantile_bin("n", 2 / 3),
        last=f"greatest({_quantile_bin('n', corpus_quantile)}, {_quantile_bin('held', trusted_quantile)})",
    )
    with_cutoffs = LookupTable.measured(
        materialize(cutoffs, "thresholds"), "language"
    ).attach(
        scored, "language", "perplexity", head="head", middle="middle", last="last"
    )
    return extend(
        with_cutoffs,
        tier="CASE WHEN bin <= head THEN 'head' WHEN bin <= middle THEN 'middle' ELSE 'tail' END",
        threshold=f"exp(last / {_BINS_PER_NAT})",
        kept="coalesce(bin <= last, false)",
    ).drop("bin", "language", "head", "middle", "last")


def filter_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    corpus_quantile: float = 0.8,
    trusted_quantile: float = 0.995,
) -> DataFrame:
    """Train on 90% of the ``trusted`` texts, calibrate on the rest, and score and flag all ``docs``.

    Returns one row per ``doc_id`` with ``lang``, ``n_tokens``, ``perplexity``, ``held_out`` and the
    columns added by ``apply_thresholds``. Training texts score lower than comparable unseen texts.

    A null or blank text has null perplexity and is rejected. A null language is treated as a separate
    language. Documents that tie at a threshold are all kept. Rows with the same id are scored
    together under their minimum ``lang``; rows with a null id are dropped. Without trusted text the
    model is uniform and keeps every document with at least one word. Empty input gives empty output,
    and other columns are ignored.
    """
    model = KneserNeyModel.fit(trusted.filter(f"NOT {_IS_HELD_OUT}"))
    metadata = select(
        docs, "doc_id", "lang", has_words=r"text RLIKE '\\S'", held_out="false"
    ).union(
        select(
            trusted.filter(_IS_HELD_OUT),
            "doc_id",
            lang="NULL",
            has_words="false",
            held_out="true",
        )
    )
    metadata = aggregate(
        metadata,
        "doc_id",
        lang="min(lang)",
        has_words="max(has_words)",
        held_out="max(held_out)",
    )
    scored = select(
        model.perplexities(docs).join(metadata, "doc_id"),
        *("doc_id", "lang", "n_tokens", "held_out"),
        perplexity="if(has_words, perplexity, NULL)",
    )
    return apply_thresholds(
        materialize(scored, "perplexities"), corpus_quantile, trusted_quantile
    )
