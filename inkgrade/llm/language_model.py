"""Per-language text likelihoods from a multinomial model over hashed byte trigrams.

Scoring a model's own training texts would reproduce their labels, including incorrect ones. To
avoid this leakage the model can be cross-fitted: texts are hashed into two folds, and each fold is
scored with the counts from the other.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from inkgrade.frames import aggregate, select
from inkgrade.functions.sql import Sql, column, literal_array
from inkgrade.llm import ragged

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Fraction of a language's text assumed to be names, code or other noise.
_NOISE = 0.1


def parse_language_tag(tag: Sql) -> Sql:
    """Extract the language from a tag like ``en-US`` or ``PT_br``; empty if it has no leading letter."""
    return f"lower(regexp_extract(trim(string({tag})), '^[A-Za-z]*', 0))"


def _fold(text: Sql, n_folds: int) -> Sql:
    return f"int(pmod(xxhash64({text}), {n_folds}))"


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets.

    Text is lowercased, and all non-letter ASCII characters are treated as spaces.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")), "", " "
    )
    data, offsets = ragged.flatten_bytes(padded)
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    data = (data * is_letter).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[is_letter[1:-1]]
    trigrams_per_text = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    return codes * np.uint32(0x9E3779B1) >> (
        32 - _BUCKET_BITS
    ), ragged.lengths_to_offsets(trigrams_per_text)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.split_batches(batches):
        for group in batch["group"].unique():
            texts = batch["text"].filter(pc.equal(batch["group"], group))
            counts = np.bincount(trigram_buckets(texts)[0])
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "slot": group.as_py() * _N_BUCKETS + nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )


def _most_common_languages(df: DataFrame, limit: int) -> list[str]:
    language_counts = aggregate(
        df.filter(f"lang NOT IN ('', '{UNDETERMINED}')"), "lang", n="count(*)"
    )
    top_languages = language_counts.orderBy(desc("n"), "lang").take(limit + 1)
    if len(top_languages) > limit:
        log.warning("more than %d languages: the rarer ones count as unlabelled", limit)
    return sorted(row.lang for row in top_languages[:limit])


def _sum_weights(log_ratios: np.ndarray, texts: pa.Array) -> np.ndarray:
    buckets, offsets = trigram_buckets(texts)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    buckets = buckets.astype(np.intp)
    sums = np.zeros((len(texts), len(log_ratios)))
    for language, weights in enumerate(log_ratios):
        sums[nonempty_rows, language] = np.add.reduceat(
            weights[buckets], offsets[nonempty_rows], dtype=np.float64
        )
    return sums


@dataclass(frozen=True)
class TrigramLanguageModel:
    """A multinomial language classifier over hashed byte trigrams.

    ``languages`` ends with ``UNDETERMINED``, which has a uniform trigram distribution.
    ``log_ratios`` holds the weights used to score the texts in each of the ``n_folds`` folds.
    """

    languages: tuple[str, ...]
    log_ratios: Broadcast
    n_folds: int

    @classmethod
    def fit(
        cls, labelled: DataFrame, cross_fitted: bool = False, max_languages: int = 256
    ) -> TrigramLanguageModel:
        """Fit the model on every ``text`` with a ``lang`` label, ignoring region and script subtags.

        The model is broadcast, so it is limited to the ``max_languages`` with the most texts; rarer
        languages are treated as unlabelled. If ``cross_fitted``, a text and its duplicates are never
        scored with their own counts, unless the other fold has no labelled text at all.
        """
        df = select(labelled, "text", lang=parse_language_tag("lang"))
        languages = _most_common_languages(df, max_languages)
        n_folds = 1 + cross_fitted
        lang_position = (
            f"array_position(CAST({literal_array(languages)} AS ARRAY<STRING>), lang)"
        )
        group = f"{_fold('text', n_folds)} * {len(languages)} + {lang_position} - 1"
        df = select(df.filter(f"{lang_position} > 0"), "text", group=group)
        slot_counts = aggregate(
            df.mapInArrow(_count, "slot bigint, n bigint"), "slot", n="sum(n)"
        )
        slots, n = (col.to_numpy() for col in slot_counts.toArrow())

        counts = np.zeros((n_folds, len(languages), _N_BUCKETS), np.float32)
        counts.put(slots, n)
        training_counts = [
            out_of_fold if out_of_fold.any() else in_fold
            for in_fold, out_of_fold in zip(counts, counts[::-1])
        ]
        probs = training_counts / np.maximum(
            np.sum(training_counts, axis=2, keepdims=True), 1
        )
        log_ratios = np.log((1 - _NOISE) * probs * _N_BUCKETS + _NOISE)
        log_ratios_bc = df.sparkSession.sparkContext.broadcast(log_ratios)
        return cls((*languages, UNDETERMINED), log_ratios_bc, n_folds)

    def log_likelihoods(self, text: str) -> Column:
        """Return per-language log-likelihoods relative to ``UNDETERMINED``.

        Text without letters scores all zeros. Each byte appears in three trigrams, so the sum over
        trigrams is divided by three.
        """
        log_ratios = self.log_ratios
        n_languages = len(self.languages)

        @arrow_udf("array<double>")
        def text_log_likelihoods(texts: pa.Array, folds: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), n_languages))
            for row_slice in ragged.slices_by_size(texts, 2 << 20):
                for fold in folds[row_slice].unique().to_pylist():
                    indices = row_slice.start + np.flatnonzero(
                        folds[row_slice].to_numpy() == fold
                    )
                    scores[indices, :-1] = (
                        _sum_weights(log_ratios.value[fold], texts.take(indices)) / 3
                    )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * n_languages, scores.ravel()
            )

        return text_log_likelihoods(text, expr(_fold(column(text), self.n_folds)))
