"""Score document quality as perplexity under an interpolated modified Kneser-Ney trigram model.

Smoothing follows Chen and Goodman (1999). The model is trained on all trusted text and grows with
it, so it is stored as a sharded table of counts. Document trigrams are shuffled to the shards, each
of which returns one partial log-probability per document. The vocabulary is not truncated.
Only per-frequent-word and per-shard values are broadcast, and both are bounded in size; the unigram
counts of all other words are joined to the shards that contain them.

Shards are queried in waves, and each wave's shuffle data is released before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, desc, inline

from inkgrade.frames import aggregate, extend, select
from inkgrade.llm import ragged, tables
from inkgrade.llm import trigram_shards as shards
from inkgrade.llm.staging import Materializer, staging
from inkgrade.llm.trigram_routing import (
    route_counts_to_tasks,
    map_records,
    iter_records,
)
from inkgrade.llm.trigram_shards import (
    CELL_SCHEMA,
    HASHED_ID_BIT,
    Codebook,
    lookup_sorted,
    rank,
)
from inkgrade.session import materialize

_BLOCK_BYTES = 6 << 20
_DOCS_PER_GROUP = 20_000
_MAX_SHARDS = 1 << 20
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Discount estimation does not need to distinguish counts at or above this value.
_COUNT_CAP = 5
# Log-probabilities are fixed-point integers at this scale, so sums are order-independent.
_UNITS_PER_NAT = 1_000_000

_WHOLE = ("whole_word", "whole_count", "whole_types")
_SPANNING_COLUMNS = ("middle", "word", "count", "first_shard", "last_shard")
_SUMMARY_COLUMNS = ("spectrum", "hashed_words", *_WHOLE, *_SPANNING_COLUMNS)
_SHARD_SCHEMA = f"shard int, n_tokens bigint, {CELL_SCHEMA}, " + ", ".join(
    f"{name} array<bigint>" for name in _SUMMARY_COLUMNS
)
_PARTIAL_SUMS_SCHEMA = "group int, n int, doc_gaps array<binary>, n_tokens array<binary>, costs array<binary>"
_COUNTS, _SPANNING, _UNIGRAMS, _PROBES = range(4)

Batches = Iterator[pa.RecordBatch]


class SmoothingParams(NamedTuple):
    """Global smoothing parameters shared by all shards.

    ``preceded`` holds the continuation count of each short code, and ``unseen`` is the unigram
    probability of an out-of-vocabulary word. The ``of_*`` fields hold the discounts for each order.
    """

    preceded: np.ndarray
    n_bigrams: int
    unseen: float
    of_unigrams: np.ndarray
    of_bigrams: np.ndarray
    of_trigrams: np.ndarray


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, _COUNT_CAP), minlength=_COUNT_CAP)[
        1:_COUNT_CAP
    ].tolist()


def discounts(spectrum: list[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the count-of-counts for 1 to 4."""
    if all(spectrum):
        y = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
        estimates = [k - (k + 1) * y * spectrum[k] / spectrum[k - 1] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class _WordIndex:
    """Maps a shard's distinct word IDs to dense sorted indices. Unknown words map to ``n``."""

    def __init__(self, ids: np.ndarray):
        self._ids = np.sort(pa.array(ids).unique().to_numpy())
        self.n, codes = len(self._ids), self._ids[self._ids < HASHED_ID_BIT]
        self._of_code = np.full(codes.max(initial=0) + 2, self.n)
        self._of_code[codes] = np.arange(len(codes))

    def number(self, ids: np.ndarray) -> np.ndarray:
        indices = self._of_code.take(ids, mode="clip")
        hashed_idx = np.flatnonzero(ids >= HASHED_ID_BIT)
        indices[hashed_idx] = rank(self._ids, ids[hashed_idx]) % (self.n + 1)
        return indices

    def after(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Pack each (context index, word) pair into one integer key, preserving sort order."""
        return contexts * (self.n + 1) + self.number(ids)


class _NgramLevel:
    """One order of the model, built from sorted ``ngrams`` and their context indices."""

    def __init__(
        self,
        ngrams: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        discount: np.ndarray,
    ):
        starts = ragged.run_starts(contexts)
        discount_mass = discount[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        discounted_probs = (counts - discount_mass) / totals.repeat(
            np.diff(starts, append=len(counts))
        )
        self._grams = ngrams
        self._seen = np.append(discounted_probs, 0.0)
        self._left_over = np.ones(contexts.max(initial=0) + 2)
        self._left_over[contexts[starts]] = (
            np.add.reduceat(discount_mass, starts) / totals
        )

    def probability(
        self, ngrams: np.ndarray, contexts: np.ndarray, lower_order: np.ndarray
    ) -> np.ndarray:
        backoff_weights = self._left_over.take(contexts, mode="clip")
        return self._seen[rank(self._grams, ngrams)] + backoff_weights * lower_order


class _ModelShard:
    """The unigram, bigram and trigram levels for one key range, built from the shard's records."""

    def __init__(self, records: list[dict], smoothing: SmoothingParams):
        empty = np.empty((3, 0), np.int64)
        cells = (shards.from_cell(r) for r in records if r["part"] == _COUNTS)
        keys, counts = next(cells, (empty, empty[0]))
        middle, last, continuation_counts = self._all_bigrams(keys, records)
        word_index = self._words = _WordIndex(np.concatenate([middle, last, keys[1]]))
        middle = word_index.number(middle)
        self._bigrams = _NgramLevel(
            word_index.after(middle, last),
            middle,
            continuation_counts,
            smoothing.of_bigrams,
        )

        context_keys = word_index.after(word_index.number(keys[0]), keys[1])
        starts = ragged.run_starts(context_keys)
        self._contexts = context_keys[starts]
        contexts = np.arange(len(starts)).repeat(
            np.diff(starts, append=len(context_keys))
        )
        ngrams = word_index.after(contexts, keys[2])
        self._trigrams = _NgramLevel(ngrams, contexts, counts, smoothing.of_trigrams)
        hashed_unigrams = (
            np.array([r["words"], r["preceded"]])
            for r in records
            if r["part"] == _UNIGRAMS
        )
        self._hashed = next(hashed_unigrams, empty[:2])
        self._smoothing = smoothing

    @staticmethod
    def _all_bigrams(
        trigrams: np.ndarray, records: list[dict]
    ) -> tuple[np.ndarray, ...]:
        """Return middle words, last words and continuation counts, including cross-shard counts."""
        bigrams, counts = shards.count_continuations(trigrams)
        spanning_records = [r for r in records if r["part"] == _SPANNING]
        is_local = ~np.isin(
            bigrams[0], np.array([r["middle"] for r in spanning_records], np.int64)
        )
        bigrams = bigrams[:, is_local]
        counts = counts[is_local]
        spanning_counts = [
            (
                np.stack(np.broadcast_arrays(r["middle"], r["words"])),
                np.array(r["preceded"]),
            )
            for r in spanning_records
        ]
        bigrams, counts = shards.merge_counts([(bigrams, counts), *spanning_counts])
        return *bigrams, counts

    def _unigram(self, words: np.ndarray) -> np.ndarray:
        smoothing = self._smoothing
        is_hashed = words >= HASHED_ID_BIT
        counts = smoothing.preceded[np.where(is_hashed, 0, words)]
        counts[is_hashed] = lookup_sorted(*self._hashed, words[is_hashed], absent=0)
        discounted_counts = counts - smoothing.of_unigrams[np.minimum(counts, 3)]
        return discounted_counts / max(smoothing.n_bigrams, 1) + smoothing.unseen

    def costs(self, trigrams: np.ndarray) -> np.ndarray:
        """Return per-trigram costs that sum to a text's negative log-probability.

        A shard may lack the unigram probability of a hashed last word, but only when the bigram is
        unseen, in which case that probability is just a multiplicative factor. The factor is
        therefore always deferred to the text's next trigram, which has the word in the middle and
        is routed to that word's shard.
        """
        middle, first, last = trigrams
        word_index = self._words
        unigram_probs = self._unigram(last)
        contexts = word_index.number(middle)
        p = self._bigrams.probability(
            word_index.after(contexts, last), contexts, unigram_probs
        )
        contexts = rank(self._contexts, word_index.after(contexts, first)) % (
            len(self._contexts) + 1
        )
        p = self._trigrams.probability(word_index.after(contexts, last), contexts, p)
        hashed_last = np.flatnonzero(last >= HASHED_ID_BIT)
        hashed_middle = np.flatnonzero(middle >= HASHED_ID_BIT)
        p[hashed_last] /= unigram_probs[hashed_last]
        p[hashed_middle] *= self._unigram(middle[hashed_middle])
        return np.rint(-_UNITS_PER_NAT * np.log(p))


def _group_sorted_records(
    batches: Batches, *keys: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Lazily group the records of a sorted partition by ``keys``."""
    return groupby(iter_records(batches), itemgetter(*keys))


def _count_words(batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches, n_bytes=_BLOCK_BYTES):
        word_hashes, word_indices, _ = shards.hash_normalised_words(batch["text"])
        yield pa.record_batch(
            {
                "word": word_hashes,
                "n": np.bincount(word_indices, minlength=len(word_hashes)),
            }
        )


def _count_trigrams(codebook: Broadcast, batches: Batches) -> Iterator[shards.Counts]:
    for batch in ragged.split_batches(batches, n_bytes=_BLOCK_BYTES):
        yield shards.counted(codebook.value.trigrams(batch["text"])[0])


def _merge_shard_counts(codebook: Broadcast, batches: Batches) -> Iterator[list[dict]]:
    """Yield each shard's merged trigram counts and its local bigram continuation counts."""
    for shard, cells in _group_sorted_records(batches, "task"):
        keys, counts = shards.total(map(shards.from_cell, cells))
        record = {
            "shard": shard,
            "n_tokens": counts.sum(),
            "spectrum": _count_of_counts(counts),
        }
        yield [
            record
            | shards.encode_cell(keys, counts)
            | _count_continuations(codebook.value, keys)
        ]


def _count_continuations(
    codebook: Codebook, trigrams: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the distinct words preceding each bigram in a shard, and list the bigrams' hashed words.

    Shard-local counts are aggregated by last word; those that span shards are listed individually.
    """
    bigrams, counts = shards.count_continuations(trigrams)
    first_shard, last_shard = codebook.shard_range(bigrams[0])
    is_local = first_shard == last_shard
    word_count_pairs, n_types = shards.counted(
        np.stack([bigrams[1], np.minimum(counts, _COUNT_CAP)])[:, is_local]
    )
    return {
        "hashed_words": np.unique(bigrams[bigrams >= HASHED_ID_BIT]),
        **dict(zip(_WHOLE, (*word_count_pairs, n_types))),
        **{
            name: values[~is_local]
            for name, values in zip(
                _SPANNING_COLUMNS, (*bigrams, counts, first_shard, last_shard)
            )
        },
    }


def _build_probes(
    codebook: Broadcast, asked: np.ndarray, batches: Batches
) -> Iterator[shards.Counts]:
    """Count each block's trigrams per ``doc_id``, for the shards selected by the ``asked`` mask."""

    def extract_doc_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        keys, row_indices = codebook.value.trigrams(batch["text"])
        selected = np.flatnonzero(asked[codebook.value.shard_of(keys)])
        return np.vstack(
            [
                keys.take(selected, axis=1),
                batch["doc_id"].to_numpy()[row_indices[selected]],
            ]
        )

    blocks = ragged.split_batches(batches, n_bytes=_BLOCK_BYTES)
    return map(shards.counted, map(extract_doc_trigrams, blocks))


def _assign_probe_tasks(
    codebook: Broadcast, tasks: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Assign each probe to one of its shard's tasks, salting deterministically by ``doc_id``."""
    shard = codebook.value.shard_of(probes)
    salt = ragged.splitmix64(probes[3].view(np.uint64))
    return tasks[shard] + salt.view(np.int64) % np.diff(tasks)[shard]


def _score_probes(
    smoothing: SmoothingParams, batches: Batches
) -> Iterator[shards.Counts]:
    """Join each task's shard records, which sort first, with the probes streamed after them.

    Yields the document IDs in each probe cell, with their token counts and costs.
    """
    for _, records in _group_sorted_records(batches, "task"):
        model_records, shard = [], None
        # Arrow's pool retains memory freed by this worker's earlier tasks, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        for record in records:
            if record["part"] != _PROBES:
                model_records.append(record)
                continue
            shard = shard or _ModelShard(model_records, smoothing)
            keys, counts = shards.from_cell(record)
            costs, encoded_doc_ids = (
                counts * shard.costs(keys[:3]),
                pa.array(keys[3]).dictionary_encode(),
            )
            sums = [
                np.bincount(encoded_doc_ids.indices.to_numpy(), values)
                for values in (counts, costs)
            ]
            yield encoded_doc_ids.dictionary.to_numpy(), np.column_stack(sums).astype(
                np.int64
            )


def _emit_partial_sums(
    smoothing: Broadcast, n_groups: int, batches: Batches
) -> Iterator[list[dict]]:
    """Yield per-document partial sums, packed into one cell per hash bucket of ``doc_id``."""
    for doc_ids, sums in shards.merge_counts_in_chunks(
        _score_probes(smoothing.value, batches)
    ):
        group = ragged.splitmix64(doc_ids.view(np.uint64)) % n_groups
        order = group.argsort(kind="stable")
        yield [
            {
                "group": group[indices[0]],
                "n": len(indices),
                "doc_gaps": shards.compress_integers(
                    np.diff(doc_ids[indices], prepend=0)
                ),
                "n_tokens": shards.compress_integers(sums[indices, 0]),
                "costs": shards.compress_integers(sums[indices, 1]),
            }
            for indices in (order[run] for run in ragged.runs(group[order]))
        ]


def _compute_perplexity(batches: Batches) -> Batches:
    def decode_partial_sums(cell: dict) -> shards.Counts:
        doc_id_deltas, *sums = (
            shards.expand(cell[name], cell["n"])
            for name in ("doc_gaps", "n_tokens", "costs")
        )
        return np.cumsum(doc_id_deltas), np.column_stack(sums)

    for _, cells in _group_sorted_records(batches, "group"):
        doc_ids, sums = shards.total(map(decode_partial_sums, cells))
        perplexity = np.exp(sums[:, 1] / _UNITS_PER_NAT / sums[:, 0])
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": sums[:, 0], "perplexity": perplexity}
        )


def _build_codebook(
    texts: DataFrame, n_codes: int, shard_tokens: int, stage: Materializer
) -> Codebook:
    """Assign short codes to the most frequent words and allocate shard capacity for all words."""
    word_counts = aggregate(
        texts.mapInArrow(_count_words, "word bigint, n bigint"), "word", n="sum(n)"
    )
    word_counts = stage(word_counts)
    totals = aggregate(
        word_counts, tokens="coalesce(sum(n), 0)", once="count_if(n = 1)"
    ).first()
    top_words = word_counts.orderBy(desc("n"), "word").limit(n_codes).toArrow()
    hashes = top_words["word"].to_numpy()
    coded_counts = top_words["n"].to_numpy()
    # Out-of-vocabulary words are looked up too, about as often as words that occur only once.
    n_hashed_tokens = totals.tokens - coded_counts.sum() + totals.once
    counts = np.concatenate([[texts.count()], coded_counts, [n_hashed_tokens]])
    shard_tokens = max(shard_tokens, int(counts.sum()) // _MAX_SHARDS + 1)
    order = hashes.argsort()
    return Codebook(hashes[order], order + shards.FIRST_WORD, counts, shard_tokens)


def _compute_unigram_stats(counts: DataFrame, spanning: DataFrame) -> DataFrame:
    """Return each word's continuation count (``preceded``) and bigram count-of-counts (``spectrum``)."""
    local_bigrams = counts.select(inline(arrays_zip(*_WHOLE))).toDF(
        "word", "count", "types"
    )
    bigram_types = local_bigrams.union(select(spanning, "word", "count", types="1"))
    spectrum = ", ".join(
        f"sum(if(count = {n}, types, 0))" for n in range(1, _COUNT_CAP)
    )
    return aggregate(
        bigram_types, "word", preceded="sum(types)", spectrum=f"array({spectrum})"
    )


def _smoothing(counts: DataFrame, unigrams: DataFrame, n_ids: int) -> SmoothingParams:
    def estimate_discounts(df: DataFrame) -> np.ndarray:
        sums = df.selectExpr(*(f"sum(spectrum[{i}])" for i in range(_COUNT_CAP - 1)))
        return discounts(list(sums.first()))

    n_bigrams, n_words, *spectrum = unigrams.selectExpr(
        "coalesce(sum(preceded), 0)",
        f"count_if(word != {shards.BOUNDARY})",
        *(
            f"count_if(least(preceded, {_COUNT_CAP}) = {n + 1})"
            for n in range(_COUNT_CAP)
        ),
    ).first()
    discount = discounts(spectrum[:-1])
    discount_mass = sum(
        discount[min(count, 3)] * n_types for count, n_types in enumerate(spectrum, 1)
    )
    # Spread the discounted mass uniformly over the vocabulary, end-of-text and the unknown word.
    oov_prob = (discount_mass / n_bigrams if n_bigrams else 1) / (n_words + 2)
    coded_unigrams = (
        unigrams.filter(f"word < {HASHED_ID_BIT}").select("word", "preceded").toArrow()
    )
    continuation_counts = np.zeros(n_ids, np.int64)
    continuation_counts[coded_unigrams["word"].to_numpy()] = coded_unigrams[
        "preceded"
    ].to_numpy()
    higher_order_discounts = estimate_discounts(unigrams), estimate_discounts(counts)
    return SmoothingParams(
        continuation_counts, n_bigrams, oov_prob, discount, *higher_order_discounts
    )


def _build_shard_records(
    counts: DataFrame, spanning: DataFrame, unigrams: DataFrame
) -> DataFrame:
    """Build the records each ``shard`` needs for scoring, with the record type in ``part``.

    These are its trigram counts, the merged continuation counts of its bigrams whose first word
    spans shards, and the unigram counts of its hashed words.
    """
    explode_shards = "explode(sequence(first_shard, last_shard))"
    array_columns = {"words": "all.word", "preceded": "all.preceded"}
    by_middle = aggregate(
        spanning,
        *("middle", "first_shard", "last_shard"),
        all="collect_list(struct(word, count AS preceded))",
    )
    spanning_records = select(
        by_middle, "middle", shard=explode_shards, part=str(_SPANNING), **array_columns
    )
    hashed_words = select(counts, "shard", word="explode(hashed_words)").unionByName(
        select(
            spanning.filter(f"word >= {HASHED_ID_BIT}"), "word", shard=explode_shards
        )
    )
    by_shard = aggregate(
        hashed_words.join(unigrams.filter(f"word >= {HASHED_ID_BIT}"), "word"),
        "shard",
        all="sort_array(collect_list(struct(word, preceded)))",
    )
    records = extend(counts.drop(*_SUMMARY_COLUMNS), part=str(_COUNTS))
    for part_df in (
        spanning_records,
        select(by_shard, "shard", part=str(_UNIGRAMS), **array_columns),
    ):
        records = records.unionByName(part_df, allowMissingColumns=True)
    return records


def _replicate_to_tasks(tasks: np.ndarray, records: DataFrame) -> DataFrame:
    """Replicate the records of shard ``s`` to every task in ``range(tasks[s], tasks[s + 1])``."""

    def replicate_records(batches: Batches) -> Batches:
        for record in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            shard = record["shard"][0].as_py()
            for task in range(tasks[shard], tasks[shard + 1]):
                yield record.append_column("task", pa.array([task], pa.int32()))

    return records.mapInArrow(replicate_records, extend(records, task="0").schema)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: the sharded ``records`` table plus the shared codebook and smoothing."""

    codebook: Broadcast
    records: DataFrame
    smoothing: SmoothingParams

    @classmethod
    def fit(
        cls, trusted: DataFrame, n_codes: int = 1_000_000, shard_tokens: int = 1_000_000
    ) -> KneserNeyModel:
        """Fit the model on every trigram in ``text``, with no vocabulary cutoff or count pruning.

        The ``n_codes`` most frequent words are encoded as short codes and the rest as hashes.
        ``shard_tokens`` bounds per-task memory. Neither setting affects the model's probabilities.
        """
        texts = select(trusted, text="coalesce(text, '')")
        with staging(texts.sparkSession, "trigram-counts") as stage:
            codebook = _build_codebook(texts, n_codes, shard_tokens, stage)
            codebook_bc = texts.sparkSession.sparkContext.broadcast(codebook)
            n_shards = codebook.n_shards
            count_fn = partial(_count_trigrams, codebook_bc)
            cells = route_counts_to_tasks(
                texts, count_fn, lambda keys: codebook_bc.value.shard_of(keys), n_shards
            )
            cells = cells.repartitionById(n_shards, "task").sortWithinPartitions("task")
            counts = stage(
                map_records(
                    cells, partial(_merge_shard_counts, codebook_bc), _SHARD_SCHEMA
                )
            )

            spanning = counts.select(inline(arrays_zip(*_SPANNING_COLUMNS)))
            spanning = aggregate(
                spanning,
                "middle",
                "word",
                "first_shard",
                "last_shard",
                count="sum(count)",
            )
            spanning = stage(spanning)
            unigrams = stage(_compute_unigram_stats(counts, spanning))
            smoothing = _smoothing(counts, unigrams, len(codebook.counts))
            records = materialize(
                _build_shard_records(counts, spanning, unigrams), "trigram-shards"
            )
        return cls(codebook_bc, records, smoothing)

    def perplexities(
        self, docs: DataFrame, probes_per_task: int = 16_000_000, n_waves: int = 2
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (words plus the end-of-text token) and ``perplexity``.

        A shard expected to receive more than ``probes_per_task`` trigrams is replicated across
        several tasks. More waves use less disk, but each wave scans the texts once. Neither setting
        affects the result.
        """
        spark = docs.sparkSession
        texts = tables.texts(docs).filter("doc_id IS NOT NULL")
        n_docs = texts.count()
        salt_counts = self._salts(n_docs, probes_per_task)
        n_groups = 1 + n_docs // _DOCS_PER_GROUP
        codebook = self.codebook
        smoothing = spark.sparkContext.broadcast(self.smoothing)

        def score_wave(wave: int) -> DataFrame:
            shard_mask = np.arange(len(salt_counts)) % n_waves == wave
            tasks = ragged.lengths_to_offsets(salt_counts * shard_mask)
            probe_fn = partial(_build_probes, codebook, shard_mask)
            task_fn = partial(_assign_probe_tasks, codebook, tasks)
            probes = route_counts_to_tasks(texts, probe_fn, task_fn, int(tasks[-1]))
            copartitioned = (
                _replicate_to_tasks(
                    tasks, self.records.filter(f"shard % {n_waves} = {wave}")
                )
                .unionByName(
                    extend(probes, part=str(_PROBES)), allowMissingColumns=True
                )
                .repartitionById(int(tasks[-1]), "task")
                .sortWithinPartitions("task", "part")
            )
            return map_records(
                copartitioned,
                partial(_emit_partial_sums, smoothing, n_groups),
                _PARTIAL_SUMS_SCHEMA,
            )

        with staging(spark, "partial-sums") as stage:
            partial_sums = [
                stage(score_wave(wave))
                for wave in range(min(n_waves, len(salt_counts)))
            ]
            result = (
                reduce(DataFrame.union, partial_sums)
                .repartitionById(n_groups, "group")
                .sortWithinPartitions("group")
                .mapInArrow(
                    _compute_perplexity,
                    "doc_id bigint, n_tokens bigint, perplexity double",
                )
            )
            return materialize(result, "perplexities")

    def _salts(self, n_docs: int, probes_per_task: int) -> np.ndarray:
        """Estimate the tasks needed per shard, assuming the documents resemble the training set."""
        codebook = self.codebook.value
        scale_factor = n_docs / max(codebook.counts[shards.BOUNDARY], 1)
        sizes = np.full(codebook.n_shards, codebook.shard_tokens)
        sizes[-1] = codebook.counts.sum() % codebook.shard_tokens
        token_counts = self.records.filter(f"part = {_COUNTS}").select(
            "shard", "n_tokens"
        )
        for shard, n_tokens in token_counts.collect():
            sizes[shard] = max(sizes[shard], n_tokens)
        return 1 + (sizes * scale_factor / probes_per_task).astype(np.int64)
