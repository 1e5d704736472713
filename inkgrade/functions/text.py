"""Expressions that split an essay into words, sentences, paragraphs, tokens and terms.

All patterns are Unicode-aware and run in time linear in the text length.
"""

from __future__ import annotations

import re

from inkgrade.functions.sql import Sql, literal

# ASCII punctuation, excluding the apostrophe and the backtick.
PUNCTUATION_CHARS = '!"#$%&()*+,-./:;<=>?@[\\]^_{|}~'

WORD_CHARACTER = r"[\p{L}\p{N}_]"
_PHRASE_CHARACTER = r"[\p{L}\p{N}_']"
WORD_PATTERN = r"(?U)\S+"
TOKEN_PATTERN = rf"(?U){WORD_CHARACTER}+(?:'{WORD_CHARACTER}+)?|\S"
PHRASE_TOKEN_PATTERN = f"{_PHRASE_CHARACTER}+"
END_MARKS_PATTERN = "[.!?]+"
_THROUGH_END_MARK = r"""[^.!?]*+[.!?]["')\]]*+"""
_SENTENCE_PATTERN = (
    rf"(?sU)(?=\S)(?:{_THROUGH_END_MARK}(?!\s))*+(?:{_THROUGH_END_MARK}|.*\S)?"
)

ESSAY_TEXT: Sql = "coalesce(full_text, '')"


def find_matches(text: Sql, pattern: str, group: int = 0) -> Sql:
    """Extract all matches of a Java regular expression, from left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def has_match(text: Sql, pattern: str) -> Sql:
    """Check whether a Java regular expression matches anywhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def without(text: Sql, pattern: str) -> Sql:
    """Remove all matches of ``pattern`` from the text."""
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def trim_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing whitespace."""
    return without(text, r"(?U)\A\s++|(?<!\s)\s++\z")


def remove_punctuation(text: Sql) -> Sql:
    """Remove punctuation without inserting spaces in its place."""
    return without(text, f"[{re.escape(PUNCTUATION_CHARS)}]")


def is_number(word: Sql) -> Sql:
    """Check whether a word consists only of ASCII digits."""
    return has_match(word, r"\A[0-9]++\z")


def words(text: Sql) -> Sql:
    """Split the text on whitespace, leaving punctuation attached to the words."""
    return find_matches(text, WORD_PATTERN)


def sentences(text: Sql) -> Sql:
    """Split the text into trimmed sentences.

    A boundary is terminal punctuation and any closing quotes or brackets, followed by whitespace.
    """
    return find_matches(text, _SENTENCE_PATTERN)


def paragraphs(text: Sql) -> Sql:
    """Split the text into non-empty, untrimmed lines. Whitespace-only lines count as paragraphs."""
    return find_matches(text, r"\V+")


def end_mark_count(text: Sql) -> Sql:
    """Count runs of full stops, exclamation marks and question marks."""
    return f"size({find_matches(text, END_MARKS_PATTERN)})"


def tokens(text: Sql) -> Sql:
    """Tokenise into words with at most one inner apostrophe, and single non-whitespace symbols."""
    return find_matches(text, TOKEN_PATTERN)


def plain_words(text: Sql, min_length: int = 1) -> Sql:
    """Extract runs of letters, numbers and underscores from the lowercased text."""
    return find_matches(f"lower({text})", f"{WORD_CHARACTER}{{{min_length},}}")


def extract_phrase_tokens(text: Sql) -> Sql:
    """Extract runs of letters, numbers, underscores and apostrophes, preserving case."""
    return find_matches(text, PHRASE_TOKEN_PATTERN)


def phrase_words(text: Sql) -> Sql:
    """Extract the lowercase tokens used to match linking phrases."""
    return f"transform({extract_phrase_tokens(text)}, run -> lower(run))"


def extract_report_words(text: Sql) -> Sql:
    """Extract lowercase words for frequency reports, excluding leading apostrophes."""
    return find_matches(f"lower({text})", f"{WORD_CHARACTER}{_PHRASE_CHARACTER}*")


def extract_term_tokens(text: Sql) -> Sql:
    """Extract lowercase TF-IDF tokens of two or more alphanumerics, after removing punctuation."""
    return find_matches(f"lower({remove_punctuation(text)})", r"[\p{L}\p{N}]{2,}")


def text_hash(text: Sql) -> Sql:
    """Compute the SHA-256 hash that caches use to detect unchanged text."""
    return f"sha2({text}, 256)"
