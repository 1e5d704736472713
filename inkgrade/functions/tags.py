"""Penn Treebank part-of-speech (POS) tags: out-of-vocabulary rules and feature definitions."""

from __future__ import annotations

from inkgrade.functions import text
from inkgrade.functions.sql import Sql

TagPair = tuple[str, str]

ARTICLES = ("a", "an", "the")

# Fallback tags for out-of-vocabulary words by suffix. The first match takes precedence.
SUFFIX_TAGS = {"ing": "VBG", "ed": "VBD", "ly": "RB", "s": "NNS"}

# Maps each POS count feature to its predicate on ``tag``.
WORD_CLASSES: dict[str, Sql] = {
    "nouns_count": "tag IN ('NN', 'NNS', 'NNP', 'NNPS')",
    "adjectives_count": "tag IN ('JJ', 'JJR', 'JJS')",
    "verbs_count": "startswith(tag, 'VB')",
    "adverbs_count": "startswith(tag, 'RB')",
    "modal_count": "tag = 'MD'",
    "foreign_word_count": "tag = 'FW'",
}

# POS bigrams whose relative frequencies are model features, in column order.
FEATURE_TAG_PAIRS: tuple[TagPair, ...] = (
    ("MD", "VB"),
    ("NN", "VBG"),
    ("PRP", "PRP"),
    ("PRP", "VBZ"),
    ("VBG", "RP"),
    ("VBD", "VBN"),
    ("IN", "NNS"),
    ("IN", "VBG"),
    ("MD", "RB"),
    ("VBG", "DT"),
    (",", "PRP"),
    ("PRP$", "NNS"),
    ("VBG", "PRP$"),
    ("JJ", "NNS"),
    ("WRB", "VBG"),
    ("VBN", "IN"),
    ("VBG", "VBN"),
    (",", "WDT"),
    ("RB", "RB"),
    ("RB", "VBN"),
    ("VBZ", "PRP"),
    ("NN", "NNS"),
)


def pair_column(pair: TagPair) -> str:
    """Return the feature column name for a tag pair, such as ``pos_comma_prp``."""
    return "pos_" + "_".join(pair).lower().replace(",", "comma").replace("$", "s")


def guess_pos_tag(token: Sql, position: Sql) -> Sql:
    """Infer the POS tag of an out-of-vocabulary token from its shape and position in the sentence."""
    is_capitalised = text.has_match(token, r"\A\p{Lu}")
    suffix_cases = " ".join(
        f"WHEN endswith(lower({token}), '{suffix}') THEN '{tag}'"
        for suffix, tag in SUFFIX_TAGS.items()
    )
    return f"""CASE
        WHEN NOT {text.has_match(token, text.WORD_CHARACTER)} THEN {token}
        WHEN {text.is_number(token)} THEN 'CD'
        WHEN {position} > 0 AND {is_capitalised} THEN 'NNP'
        {suffix_cases}
        WHEN {token} IS NOT NULL THEN 'NN'
    END"""
