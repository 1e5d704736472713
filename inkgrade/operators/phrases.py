"""Features from the phrase lists: stop words, connectives, linking phrases and phrasal verbs.

Small lists are inlined into the query plan as literals, so matching is a projection. Larger
lists remain a DataFrame: a join finds the whole-word entries in each essay, and a
``PhraseIndex`` counts its phrasal verbs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions import sequences, text
from inkgrade.functions.sql import Sql, array, is_in, let, literal, literal_array
from inkgrade.operators.copies import anti_join
from inkgrade.operators.lookup import LookupTable
from inkgrade.operators.phrase_index import PhraseIndex
from inkgrade.operators.structure import TEXT_METRICS, with_text_parts

MAX_INLINE_ENTRIES = 2000
MAX_INLINE_ENTRY_BYTES = 200
OVERUSE_THRESHOLD = 10

_EMPTY_ENTRIES = "CAST(array() AS ARRAY<STRING>)"

# The words or n-grams each whole-word list is matched against. Phrasal verbs match as substrings.
_MATCH_UNITS: dict[str, Sql] = {
    "stopword": "words",
    "connective": "transform(words, word -> lower(word))",
    "two_word": sequences.ngrams("phrase_words", 2),
    "three_word": sequences.ngrams("phrase_words", 3),
}
LIST_NAMES = (*_MATCH_UNITS, "phrasal_verb")

# Feature name -> (required lists, SQL expression). In an expression, a list name refers to the
# array column of that list's matches, including duplicates.
_FEATURES: dict[str, tuple[tuple[str, ...], Sql]] = {
    "word_count_no_stopwords": (("stopword",), "bigint(size(words) - size(stopword))"),
    "unique_linking_words_count": (
        ("connective",),
        f"bigint(size(filter({sequences.item_counts('connective')}, c -> c.n < {OVERUSE_THRESHOLD})))",
    ),
    "linking_phrases_count": (
        ("two_word", "three_word"),
        "bigint(size(array_distinct(two_word)) + size(array_distinct(three_word)))",
    ),
    "phrasal_verbs_count": (("phrasal_verb",), "bigint(size(phrasal_verb))"),
}


def clean_entries(phrase_lists: DataFrame) -> DataFrame:
    """Trim and lowercase the entries, dropping null and blank ones."""
    entries = select(
        phrase_lists, "list_name", phrase=f"lower({text.trim_whitespace('phrase')})"
    )
    return entries.filter("phrase != ''")


def build_lexicon_table(phrase_lists: DataFrame) -> DataFrame:
    """Return the deduplicated, cleaned entries with their occurrence and word counts."""
    counts = aggregate(
        clean_entries(phrase_lists), "list_name", "phrase", times_listed="count(*)"
    )
    return extend(counts, n_words=f"size({text.words('phrase')})")


def screen_phrases(essays: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the matches and matching essays of each candidate ``phrase`` as a phrasal verb.

    Candidates are cleaned like list entries, and each gets a row even if it never occurs. The
    essays must be unique by ``text_id``.
    """
    phrases = clean_entries(extend(candidates, list_name="'phrasal_verb'")).select(
        "phrase"
    )
    hits = PhraseIndex.of(phrases.distinct()).hits(essays, f"lower({text.ESSAY_TEXT})")
    zero_filled = hits.select("phrase", "n").union(extend(phrases, n="0L"))
    return aggregate(
        zero_filled, "phrase", occurrences="sum(n)", n_essays="count_if(n > 0)"
    )


def _substring_matches(entries: Sql) -> Sql:
    """Build an array with each entry once per non-overlapping match in the lowercased text."""
    matched_bytes = "octet_length(lowered) - octet_length(replace(lowered, entry))"
    match_count = f"int(({matched_bytes}) div octet_length(entry))"
    return f"flatten(transform({entries}, entry -> array_repeat(entry, {match_count})))"


def _prefilter_entries(entries: Sequence[str]) -> Sql:
    """Build an expression that prunes the inlined entries before the full substring search.

    An entry can match only if its first word ends at a space followed by the suffix of some
    entry. Phrasal verbs share a few particles, so one scan finds these spaces and leaves little
    text to compare.
    """
    by_first_word = defaultdict(list)
    for entry in entries:
        by_first_word[entry[: max(entry.find(" "), 0)]].append(entry)
    suffix_regex = "|".join(
        sorted({re.escape(e.partition(" ")[2]) for e in entries if " " in e})
    )
    if not suffix_regex:
        return f"concat({_EMPTY_ENTRIES}, {literal_array(entries)})"
    segments = f"split(lowered, {literal(f' (?={suffix_regex})')})"
    max_word_len = max(map(len, by_first_word))
    endings = (
        f"array_join(transform({segments}, piece -> right(piece, {max_word_len})), ' ')"
    )
    groups = array(
        literal_array([word, *group]) for word, group in by_first_word.items()
    )
    candidates = f"filter({groups}, g -> contains(endings, g[0]))"
    return let(
        "endings",
        endings,
        f"flatten(transform({candidates}, g -> {sequences.tail('g')}))",
    )


@dataclass(frozen=True)
class PhraseLists:
    """Cleaned phrase list ``entries``. If small enough, ``inline`` also holds them by list name."""

    entries: DataFrame
    inline: dict[str, list[str]] | None

    @classmethod
    def of(
        cls, phrase_lists: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
    ) -> PhraseLists:
        """Build the lists from a DataFrame with ``list_name`` and ``phrase`` columns."""
        entries = clean_entries(phrase_lists).filter(is_in("list_name", LIST_NAMES))
        short_phrase = (
            f"if(octet_length(phrase) <= {MAX_INLINE_ENTRY_BYTES}, phrase, NULL)"
        )
        collected = select(entries, "list_name", phrase=short_phrase).take(
            max_inline + 1
        )
        if len(collected) > max_inline or any(row.phrase is None for row in collected):
            return cls(entries, None)
        inline = {
            name: sorted({row.phrase for row in collected if row.list_name == name})
            for name in LIST_NAMES
        }
        return cls(entries, inline)

    def listed(self, list_name: str) -> DataFrame:
        """Return the distinct phrases in the given list."""
        return select(
            self.entries.filter(f"list_name = {literal(list_name)}"), "phrase"
        ).distinct()

    def measure(
        self,
        essays: DataFrame,
        names: Sequence[str],
        *keep_cols: str,
        key: str = "text_id",
    ) -> DataFrame:
        """Return ``keep_cols`` and the named phrase features or text metrics.

        Unless the lists are ``inline``, the essays must be unique by ``key``.
        """
        lists = [
            dep for name in names if name in _FEATURES for dep in _FEATURES[name][0]
        ]
        exprs = {name: TEXT_METRICS.get(name) or _FEATURES[name][1] for name in names}
        return select(
            self._with_matches(essays, lists, key, exprs.values()), *keep_cols, **exprs
        )

    def hits(self, essays: DataFrame) -> DataFrame:
        """Count each connective, linking phrase and phrasal verb per essay."""
        names = [name for name in LIST_NAMES if name != "stopword"]
        counts = ", ".join(
            f"transform({sequences.item_counts(name)}, c -> ({literal(name)}, c.item, c.n))"
            for name in names
        )
        matched = self._with_matches(essays, names, "text_id")
        return matched.selectExpr(
            "text_id", f"inline(concat({counts})) AS (list_name, phrase, n)"
        )

    def without_stop_words(self, df: DataFrame, word_col: str) -> DataFrame:
        """Drop rows whose ``word_col`` is a stop word. Aggregate by word first to avoid skew."""
        if self.inline is not None:
            return df.filter(f"NOT {is_in(word_col, self.inline['stopword'])}")
        return anti_join(
            df, self.listed("stopword").toDF(word_col).hint("merge"), [word_col]
        )

    def _with_matches(
        self,
        essays: DataFrame,
        list_names: Sequence[str],
        key: str,
        extra_exprs: Iterable[Sql] = (),
    ) -> DataFrame:
        """Add a column of matches per list, plus the text parts that ``extra_exprs`` reference."""
        match_exprs = (_MATCH_UNITS.get(name, "lowered") for name in list_names)
        df = parts_df = with_text_parts(essays, [*match_exprs, *extra_exprs])
        matches = {}
        for name in list_names:
            found = f"coalesce({name}_found, {_EMPTY_ENTRIES})"
            if self.inline is None:
                df = df.join(self._entries_found(parts_df, name, key), key, "left")
            if name not in _MATCH_UNITS:
                candidates = self.inline and _prefilter_entries(self.inline[name])
                matches[name] = _substring_matches(candidates) if candidates else found
            elif self.inline:
                matches[name] = (
                    f"filter({_MATCH_UNITS[name]}, u -> {is_in('u', self.inline[name])})"
                )
            else:
                matches[name] = (
                    f"filter({_MATCH_UNITS[name]}, u -> array_contains({found}, u))"
                )
        return extend(df, **matches)

    def _entries_found(
        self, parts_df: DataFrame, list_name: str, key: str
    ) -> DataFrame:
        """Collect one list's matching entries per essay. Array size is bounded by essay length."""
        phrases = self.listed(list_name)
        if list_name not in _MATCH_UNITS:
            hits = PhraseIndex.of(phrases).hits(parts_df, "lowered", key)
            occurrences = "flatten(collect_list(array_repeat(phrase, int(n))))"
            return aggregate(hits, key, **{f"{list_name}_found": occurrences}).hint(
                "merge"
            )
        units = select(
            parts_df, key, unit=f"explode(array_distinct({_MATCH_UNITS[list_name]}))"
        )
        matched = LookupTable.measured(phrases, "phrase").attach(
            units, "unit", key, "inner"
        )
        return aggregate(
            matched, key, **{f"{list_name}_found": "collect_set(unit)"}
        ).hint("merge")
