"""Quality rules based on fixed text statistics and similarity to trusted texts.

Word unigrams and bigrams are hashed into buckets. The trusted texts and the raw corpus each define
a multinomial over the buckets, and a document's score is its mean log-likelihood ratio between the
two, as in Xie et al. (2023). A fixed threshold replaces their sampling step, so filtering is
deterministic. Everything runs in Spark SQL, and scoring needs no shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, select
from inkgrade.functions.sql import Sql, let, literal
from inkgrade.llm.expressions import TEXT, named_struct, with_struct_fields

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal(r"[#*$%&|<>]")
_WORDS = f"regexp_extract_all({TEXT}, {_WORD_PATTERN}, 0)"

# Weights are stored as fixed-point integers so that sums are exact.
_UNITS_PER_NAT = 1000


def _unigram_bucket(n_buckets: int) -> Sql:
    return f"int(pmod(xxhash64(word), {n_buckets}))"


def _bigram_bucket(n_buckets: int) -> Sql:
    """Hash a bigram to a bucket. The last word pairs with end-of-text, so n words give 2n n-grams."""
    return f"int(pmod(xxhash64(word, ' ', get(words, at + 1)), {n_buckets}))"


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        n_buckets: int = 65_536,
        smoothing: float = 8.0,
    ) -> LikelihoodRatioModel:
        """Fit the weights from n-gram counts in the ``text`` column of both tables.

        Each task shuffles at most ``n_buckets`` rows, regardless of word skew. ``smoothing`` is
        added to each trusted count and a proportional amount to each raw count, which shrinks
        the weights of rare buckets toward zero. Raw counts are reduced by one so that an n-gram is
        not evidence against itself. If either table has no words, all weights are zero.
        """
        labeled_docs = select(raw, is_trusted="false", words=_WORDS).union(
            select(trusted, is_trusted="true", words=_WORDS)
        )
        ngrams = select(
            labeled_docs.selectExpr(
                "*", "posexplode_outer(words) AS (at, word)"
            ).filter("at IS NOT NULL"),
            "is_trusted",
            bucket=f"explode(array({_unigram_bucket(n_buckets)}, {_bigram_bucket(n_buckets)}))",
        )
        counts = aggregate(
            ngrams,
            "bucket",
            trusted="count_if(is_trusted)",
            raw="count_if(NOT is_trusted)",
        ).collect()

        n_trusted = sum(row.trusted for row in counts)
        n_raw = sum(row.raw for row in counts)
        weights = [0] * n_buckets
        for row in counts if n_raw else []:
            expected = max(row.raw - 1, 0) * n_trusted / n_raw
            ratio = (row.trusted + smoothing) / (expected + smoothing)
            weights[row.bucket] = round(_UNITS_PER_NAT * math.log(ratio))
        return cls(tuple(weights))

    def score(self) -> Sql:
        """Return SQL that scores the ``words`` array in nats per n-gram, or null if it is empty."""
        n_buckets = len(self.weights)
        weight_array = f"from_json('{json.dumps(self.weights, separators=(',', ':'))}', 'array<int>')"
        word_score = f"weight[{_unigram_bucket(n_buckets)}] + weight[{_bigram_bucket(n_buckets)}]"
        word_scores = let(
            "weight", weight_array, f"transform(words, (word, at) -> {word_score})"
        )
        total = f"aggregate({word_scores}, 0L, (so_far, more) -> so_far + more)"
        return f"try_divide({total}, {2 * _UNITS_PER_NAT}D * size(words))"


def _filter_duplicate_keys(items: Sql, key_template: str) -> Sql:
    """Sort ``items`` and keep those with a duplicate key, given by the format string ``key_template``."""
    item_key, prev_key, next_key = (
        key_template.format(x) for x in ("item", "get(row, at - 1)", "get(row, at + 1)")
    )
    duplicates = (
        f"filter(row, (item, at) -> {item_key} = {next_key} OR {item_key} = {prev_key})"
    )
    return let("row", f"sort_array({items})", duplicates)


def _repeated_word_count() -> Sql:
    """Count the entries of ``words`` covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into one integer, and sorting those rules out most
    trigrams. The remaining candidates are compared as text, so the count is exact.
    """
    packed_hashes = """transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> shiftleft(bigint(hash(word, words[at + 1], words[at + 2])), 32) + at)"""
    candidates = f"transform({_filter_duplicate_keys(packed_hashes, 'shiftright({}, 32)')}, n -> int(n & 4294967295))"
    trigram = named_struct(text="array_join(slice(words, at + 1, 3), ' ')", at="at")
    repeated = _filter_duplicate_keys(
        f"transform({candidates}, at -> {trigram})", "{}.text"
    )
    covered_positions = (
        f"flatten(transform({repeated}, twin -> sequence(twin.at, twin.at + 2)))"
    )
    return f"size(array_distinct({covered_positions}))"


def _text_statistics() -> dict[str, Sql]:
    lines = f"filter(split({TEXT}, '\\n'), line -> line RLIKE {_WORD_PATTERN})"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({TEXT}, {_SYMBOL_PATTERN})",
        "n_dup_lines": let("lines", lines, "size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": _repeated_word_count(),
    }
    return {name: f"bigint({sql})" for name, sql in counts.items()}


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatioModel, threshold: float = -0.1
) -> DataFrame:
    """Add statistics over the full ``text`` and quality filter flags to every row.

    ``n_words``         tokens delimited by ASCII whitespace
    ``word_chars``      code points in words
    ``n_symbols``       occurrences of the characters ``#*$%&|<>``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by trigrams that occur more than once
    ``log_ratio``       the model's score
    ``base_failed``     fewer than 50 words, or more than half of them repeated
    ``kept``            not ``base_failed``, and ``log_ratio`` at or above ``threshold``

    A null or blank text gets zero counts and a null score, and fails. Rows are evaluated
    independently, so duplicate rows get the same result and an empty table stays empty. Other
    columns pass through unchanged, including nulls, but any with the names above are overwritten.
    """
    metrics = _text_statistics() | {"log_ratio": model.score()}
    base_failed = f"m.n_words < {MIN_WORDS} OR 100 * m.n_repeat_words > {MAX_REPEAT_PERCENT} * m.n_words"
    result = named_struct(
        **{name: f"m.{name}" for name in metrics},
        base_failed=base_failed,
        kept=f"NOT ({base_failed}) AND m.log_ratio >= {literal(float(threshold))}",
    )
    return with_struct_fields(
        docs, let("m", let("words", _WORDS, named_struct(**metrics)), result)
    )
