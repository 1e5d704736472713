"""Word lists for the gazetteer labelers, stored as a lookup table of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select, create_summary_df
from inkgrade.functions.sql import Sql, let
from inkgrade.llm.expressions import TEXT
from inkgrade.llm.joins import aggregate_for_join
from inkgrade.operators.lookup import LookupTable, inline_value

# Small default lists. All entries are lower case.
DEFAULT_GAZETTEERS = {
    # Common English, French, German and Spanish given names.
    "given_name": """
        alejandro alice ana andreas anna antonio barbara camille carlos carmen catherine charles
        claire daniel david elena elizabeth emily emma françois hans isabel isabelle jacques james
        jane javier jean jennifer john josé juan julia jürgen karl klaus laura linda lucía luis maria
        maría marie mary michael miguel monika nathalie nicolas pablo patricia paul peter philippe
        pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""",
    # Words that start or end the names of non-person entities, such as organisations and places.
    "thing_word": """
        avenue bank city college commons company corporation county foundation general institute
        licence license new public republic road saint san software state states street the united
        university version""",
    "mail_ending": "com de edu es eu fr gov info io net org uk",
    "street_word": "ave avenida avenue blvd boulevard calle drive lane rd road rue street",
    # Words that indicate placeholder credentials.
    "placeholder_word": "changeme dummy example placeholder redacted sample xxxx your",
    # Access key prefixes used by well-known services.
    "key_prefix": "aiza akia asia ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-",
    # The leading digits of the main payment card networks.
    "card_prefix": "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 60 62 64 65",
    # Country codes followed by their IBAN length.
    "iban_length": "at20 be16 ch21 de22 dk18 es24 fi18 fr27 gb22 ie22 it27 nl18 pl28 pt25 se24",
    # The first groups of the main IPv6 address blocks in use.
    "ip_prefix": "2001 2003 2400 2600 2800 2a00 2a01 2a02 2c0f fd00 fe80",
    # North American toll-free codes, which belong to businesses.
    "toll_free_code": "800 833 844 855 866 877 888",
    # Example ID numbers commonly used in forms and documentation.
    "sample_number": "111-11-1111 111-22-3333 123-45-6789",
}


def load_default_gazetteers(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_GAZETTEERS`` as ``list_name`` and ``entry`` rows to union with your own."""
    rows = (
        (name, entry)
        for name, entries in DEFAULT_GAZETTEERS.items()
        for entry in entries.split()
    )
    return create_summary_df(spark, rows, "list_name string, entry string")


@dataclass(frozen=True)
class Gazetteers:
    """Lookup table of all gazetteer entries, keyed by ``list_name:entry``."""

    entries: LookupTable

    @classmethod
    def of(cls, entries_df: DataFrame) -> Gazetteers:
        """Build the lookup table from ``list_name`` and ``entry`` rows.

        Entries are trimmed and lower-cased, and nulls and duplicates are dropped.
        """
        keys = (
            select(entries_df, key="list_name || ':' || lower(trim(entry))")
            .dropna()
            .distinct()
        )
        return cls(LookupTable.measured(keys, "key"))

    def vote(
        self, docs: DataFrame, spans: Sql, vote_expr: Sql
    ) -> tuple[DataFrame, Sql]:
        """Return the documents and an array expression that evaluates ``vote_expr`` per span.

        ``vote_expr`` can reference ``span``, the current element of ``spans``, and ``listed``, the
        ``vote`` of the first of the span's ``lookups`` whose ``key`` is a gazetteer entry (null if
        there is none). Small gazetteers are inlined in the query plan as constants. Larger ones are
        joined to the lookup keys of each distinct text, which adds a ``_listed`` column.
        """

        def build_votes_expr(is_entry: Sql) -> Sql:
            lookup_vote = f"get(filter(span.lookups, asked -> {is_entry}), 0).vote"
            return (
                f"transform({spans}, span -> {let('listed', lookup_vote, vote_expr)})"
            )

        if self.entries.inline:
            is_entry = f"{inline_value('lists', 'asked.key')} IS NOT NULL"
            return docs, let("lists", self.entries.inline, build_votes_expr(is_entry))

        docs = extend(docs.drop("_listed"), _digest=f"md5({TEXT})")
        lookup_keys = select(
            docs,
            "_digest",
            key=f"explode(array_distinct(flatten({spans}.lookups).key))",
        )
        matched_keys = self.entries.attach(lookup_keys, "key", "_digest", "left_semi")
        docs = docs.join(
            aggregate_for_join(matched_keys, "_digest", _listed="collect_set(key)"),
            "_digest",
            "left",
        )
        return docs.drop("_digest"), build_votes_expr(
            "array_contains(_listed, asked.key)"
        )
