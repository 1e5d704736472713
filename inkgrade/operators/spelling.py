"""Spell checking against a dictionary table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select, top_k_rows
from inkgrade.functions import text
from inkgrade.functions.sql import Sql, is_in, let
from inkgrade.operators.lookup import LookupTable, inline_value

# Chat shorthand that dictionaries list as a letter of the alphabet.
ALWAYS_MISSPELT = ("u",)

CHECKED_WORDS: Sql = text.words(text.remove_punctuation(text.ESSAY_TEXT))


def _is_misspelt(is_unknown: Sql) -> Sql:
    return f"{is_in('word', ALWAYS_MISSPELT)} OR {is_unknown} AND NOT {text.is_number('word')}"


@dataclass(frozen=True)
class Dictionary:
    """Spell checker that accepts numbers and words found as written or, optionally, lowercased."""

    known: LookupTable
    tries_lower_case: bool = True

    @classmethod
    def of(cls, spelling_words: DataFrame, tries_lower_case: bool = True) -> Dictionary:
        """Build the dictionary from a DataFrame with a ``word`` column."""
        words = select(spelling_words, "word")
        return cls(
            LookupTable.measured(words.distinct(), "word", source=words),
            tries_lower_case,
        )

    def check(
        self, essays: DataFrame, key: str = "text_id", *keep_cols: str
    ) -> DataFrame:
        """Return one row per ``word`` with a ``misspelt`` flag; both are null for empty essays."""
        df = select(essays, key, *keep_cols, word=f"explode_outer({CHECKED_WORDS})")
        df = self.known.attach(df, "word", key, as_written="true")
        is_unknown = "as_written IS NULL"
        if self.tries_lower_case:
            df = self.known.attach(
                df, "if(as_written, NULL, lower(word))", key, lowered="true"
            )
            is_unknown += " AND lowered IS NULL"
        return select(df, key, *keep_cols, "word", misspelt=_is_misspelt(is_unknown))

    def with_mistake_rates(self, essays: DataFrame, key: str = "text_id") -> DataFrame:
        """Add each essay's word count, misspelt word count and misspelling rate.

        This is a projection if the dictionary is ``inline``; otherwise ``key`` must be unique.
        """
        if self.known.inline:
            forms = ("word", "lower(word)") if self.tries_lower_case else ("word",)
            is_unknown = " AND ".join(
                f"{inline_value('known', form)} IS NULL" for form in forms
            )
            misspelt = f"filter(_checked, word -> {_is_misspelt(is_unknown)})"
            misspelt = let("known", self.known.inline, misspelt)
            counts = {
                "n_words": "bigint(size(_checked))",
                "n_misspelt": f"bigint(size({misspelt}))",
            }
            df = extend(extend(essays, _checked=CHECKED_WORDS), **counts).drop(
                "_checked"
            )
        else:
            df = essays.join(
                word_totals(self.check(essays, key), key).hint("merge"), key
            )
        return extend(df, spelling_mistakes_percent="try_divide(n_misspelt, n_words)")

    def top_misspellings(self, essays: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` most frequent misspelt words, lowercased, with their essay counts."""
        misspelt = select(
            self.check(essays).filter("misspelt"), "text_id", word="lower(word)"
        )
        per_essay = aggregate(misspelt, "text_id", "word", n="count(*)")
        counts = aggregate(per_essay, "word", n="sum(n)", n_essays="count(*)")
        return select(
            top_k_rows(counts, "n DESC, word", k), "word", "rank_no", "n", "n_essays"
        )


def word_totals(checked_words: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_words`` and ``n_misspelt``, grouped by ``keys``."""
    return aggregate(
        checked_words, *keys, n_words="count(word)", n_misspelt="count_if(misspelt)"
    )
