"""An exact prefix filter for word-level edit similarity, using bigrams (Chaudhuri et al., 2006).

An edit changes at most two word bigrams. So under a global bigram ordering, two similar texts share
a bigram within their prefixes, where a prefix has one more bigram than the edits can change. Here
bigrams are ordered by ascending frequency. Boilerplate sorts last, so texts that only share a
passage rarely become candidates, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, select
from inkgrade.llm.joins import aggregate_for_join
from inkgrade.llm.staging import (
    Materializer,
    run_in_partitioned_passes,
    run_in_passes,
    wave_count,
)

# The high bits sort buckets by frequency; the rest fingerprint the set of texts containing the bigram.
_BUCKET_KEY = "shiftleft(floor(8 * log2(n)), 54) | shiftrightunsigned(xxhash64(n, ids, low, high), 10)"
_BYTES_PER_PAIR = 64


def _find_shared_bigrams(held: DataFrame) -> DataFrame:
    """Return ``id`` and ``bucket`` for each occurrence of a bigram found in multiple clusters."""
    bigram_stats = aggregate_for_join(
        held, "pair", n="count(*)", ids="bit_xor(id)", low="min(clan)", high="max(clan)"
    )
    shared_bigrams = select(
        bigram_stats.filter("low < high"), "pair", bucket=_BUCKET_KEY
    )
    return held.join(shared_bigrams, "pair").select("id", "bucket")


def assign_prefix_buckets(
    texts: DataFrame,
    text_bigrams: DataFrame,
    threshold: float,
    materializer: Materializer,
    shuffle_budget: int,
) -> DataFrame:
    """Return ``id`` and ``buckets`` such that similar texts in different clusters share a bucket.

    ``texts`` has an ``id`` and a ``length`` in words. ``text_bigrams`` has ``id``, ``clan`` (the
    cluster ID) and ``pairs`` (the word bigram hashes, padded with one extra at each end). Texts with
    too many bigrams unique to their cluster are omitted. Buckets are keyed by the set of texts
    containing the bigram, so a shared passage produces one bucket rather than hundreds. Each pass
    shuffles about ``shuffle_budget`` bytes.
    """
    n_unshared = "length + 1 - size(shared)"
    n_remaining = (
        f"int(floor({2 * (1 - threshold)}D * length + 1e-6) + 1 - ({n_unshared}))"
    )
    prefix = f"array_distinct(slice(shared, 1, {n_remaining}))"

    def build_prefixes(shared_bigrams: DataFrame) -> DataFrame:
        sorted_buckets = "sort_array(collect_list(bucket))"
        buckets_by_text = aggregate(
            shared_bigrams.repartition("id"), "id", shared=sorted_buckets
        )
        buckets_by_text = buckets_by_text.join(texts.select("id", "length"), "id")
        return select(
            buckets_by_text.filter(f"{n_remaining} > 0"), "id", buckets=prefix
        )

    n_passes = wave_count(texts, f"{_BYTES_PER_PAIR}L * (length + 1)", shuffle_budget)
    bigrams = select(text_bigrams, "id", "clan", pair="explode(pairs)")
    shared_bigrams = run_in_partitioned_passes(
        bigrams, "pair", _find_shared_bigrams, materializer, n_passes
    )
    return run_in_passes(
        shared_bigrams,
        "xxhash64(id)",
        build_prefixes,
        materializer,
        (n_passes + 1) // 2,
    )
