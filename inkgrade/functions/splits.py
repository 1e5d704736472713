"""Deterministic holdout splits and cross-validation folds based on a hash of the essay id.

An essay's assignment does not depend on row order, partitioning or other essays, so it is stable
across task retries and as the corpus grows.
"""

from __future__ import annotations

from inkgrade.functions.sql import Sql, array

TRAINING_SEED = 123
STUDY_SEED = 100


def _seeded_hash(key: Sql, seed: int | Sql) -> Sql:
    return f"bigint(conv(left(md5(concat(string({seed}), ':', {key})), 8), 16, 10))"


def is_held_out(key: Sql, seed: int | Sql, holdout_buckets: int = 2) -> Sql:
    """Check whether the key is in the holdout set, which covers ``holdout_buckets`` of 10 hash buckets."""
    return f"({_seeded_hash(key, seed)} % 10 < {holdout_buckets})"


def folds(key: Sql, n_folds: int, n_repeats: int) -> Sql:
    """Return an array with the key's fold index for each cross-validation repeat."""
    if n_folds < 2 or n_repeats < 1:
        raise ValueError("cross-validation needs at least two folds and one repeat")
    return array(
        f"int({_seeded_hash(key, repeat)} % {n_folds})"
        for repeat in range(1, n_repeats + 1)
    )
