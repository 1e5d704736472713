"""Regex pre-tokenization using ``tiktoken``'s Unicode character classes.

Each Unicode release adds letters and digits, so two regex engines can disagree on a class such
as ``\\p{L}``. Token IDs must not depend on that. The classes are read from ``tiktoken`` once, on the
driver. If a worker's ``regex`` package classifies a character differently, the worker substitutes
a character with the expected classes before matching.
"""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

from inkgrade.llm import ragged

_CHAR_CLASS_PATTERN = re.compile(r"\\[pP]\{[^}]+\}|\\[dDsSwW]")
_SURROGATES = range(0xD800, 0xE000)

# Run-length encoded class membership of each code point, as (bitmasks, run lengths).
CharClasses = tuple[np.ndarray, np.ndarray]


def _char_class_bitmasks(pattern: str, extract_matches) -> np.ndarray:
    """Return a class bitmask per code point. ``extract_matches`` selects a class's characters from a text."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    bitmasks = np.zeros(sys.maxunicode + 1, np.uint32)
    for bit, char_class in enumerate(sorted(set(_CHAR_CLASS_PATTERN.findall(pattern)))):
        bitmasks[
            np.frombuffer(
                extract_matches(f"{char_class}+", all_chars).encode("utf-32-le"), "<u4"
            )
        ] |= (1 << bit)
    return bitmasks


@cache
def library_classes(pattern: str) -> CharClasses:
    """Return ``tiktoken``'s definitions of the character classes used in ``pattern``."""
    ranks = {bytes([byte]): byte for byte in range(256)}

    def extract_matches(class_pattern: str, text: str) -> str:
        encoding = tiktoken.Encoding(
            class_pattern,
            pat_str=class_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding.decode(encoding.encode_ordinary(text))

    bitmasks = _char_class_bitmasks(pattern, extract_matches)
    starts = ragged.run_starts(bitmasks)
    return bitmasks[starts], np.diff(starts, append=len(bitmasks))


class RegexSplitter:
    """Splits text by a pattern using the given character classes, regardless of ``regex`` version."""

    def __init__(self, definition: tuple[str, CharClasses]):
        pattern, classes = definition
        self._pattern = regex.compile(pattern)
        self._stand_ins = {}
        expected = np.repeat(*classes)
        actual = _char_class_bitmasks(
            pattern,
            lambda class_pattern, text: "".join(regex.findall(class_pattern, text)),
        )
        for bitmask in np.unique(expected[actual != expected]):
            substitute = int(
                np.flatnonzero((expected == bitmask) & (actual == bitmask))[-1]
            )
            mismatched = np.flatnonzero(
                (expected == bitmask) & (actual != bitmask)
            ).tolist()
            self._stand_ins |= dict.fromkeys(mismatched, substitute)
        first_mismatch = min(self._stand_ins, default=sys.maxunicode)
        self._may_be_disputed = re.compile(
            rf"[\U{first_mismatch:08x}-\U{sys.maxunicode:08x}]"
        )

    def pieces(self, text: str) -> list[str]:
        """Return the pattern's matches, which must cover the whole text."""
        translated = (
            text.translate(self._stand_ins)
            if self._may_be_disputed.search(text)
            else text
        )
        pieces = self._pattern.findall(translated, concurrent=False)
        if sum(map(len, pieces)) != len(text):
            raise ValueError("the split pattern leaves some characters unmatched")
        if translated == text:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]
