"""Banded edit distance between two word sequences (Ukkonen, 1985).

Uses the bit-parallel algorithm of Myers (1999). Each column of the band is stored as two bit
vectors, ``vp`` and ``vn``, which mark the positive and negative vertical deltas between adjacent
rows. Each word therefore takes a few integer operations regardless of the band width.
"""

from __future__ import annotations

import numpy as np

# Number of columns processed between downward shifts of the band.
_STRIDE = 64
_INITIAL_DISTANCE_LIMIT = 512


def banded_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    length_diff = distance = len(a) - len(b)
    band_margin = (max_distance - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(b), _STRIDE):
        if distance > max_distance:
            break
        stop = min(start + _STRIDE, len(b))
        shift = max(start - band_margin, 0) - top
        top_distance += _distance_delta(vp, vn, shift)
        vp = vp >> shift
        vn = vn >> shift
        top = top + shift
        overlap = bottom - top
        bottom = min(stop + length_diff + band_margin, len(a))
        band_mask = (1 << bottom - top) - 1
        vp |= band_mask >> overlap << overlap

        matches = np.packbits(
            b[start:stop, None] == a[top:bottom], axis=1, bitorder="little"
        )
        for match_mask in matches.view(f"V{matches.shape[1]}").ravel().tolist():
            xv = int.from_bytes(match_mask, "little") | vn
            d0 = ((xv & vp) + vp ^ vp) | xv
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vn = hp & d0 & band_mask
            vp = ((vp & d0) << 1 | band_mask ^ (hp | d0)) & band_mask
        top_distance += stop - start
        # The distance never decreases along the diagonal ending at the last cell, so this is a lower bound.
        distance = top_distance + _distance_delta(vp, vn, stop + length_diff - top)
    return distance if distance <= max_distance else None


def _distance_delta(vp: int, vn: int, n_rows: int) -> int:
    mask = (1 << n_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Check whether the edit similarity, ``1 - distance / max_len``, is at least ``threshold``.

    The band starts as a single diagonal and widens as needed, so even very long near duplicates
    are cheap to verify.
    """
    min_len, max_len = sorted((len(a), len(b)))
    max_distance = int(max_len * (1 - threshold) + 1e-9)
    if max_len - np.count_nonzero(a[:min_len] == b[:min_len]) <= max_distance:
        return True
    current_limit = _INITIAL_DISTANCE_LIMIT
    while banded_edit_distance(a, b, min(current_limit, max_distance)) is None:
        if current_limit >= max_distance:
            return False
        current_limit *= 8
    return True
