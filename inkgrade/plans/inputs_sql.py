"""DuckDB SQL for the input views and text-processing helpers shared by the other SQL modules."""

from __future__ import annotations

from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES

# Characters with the Unicode White_Space property, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
PUNCTUATION_PATTERN = r"'[!-&(-/:-@\[-_{-~]'"
TOKEN_PATTERN = rf"'[\p{{L}}\p{{N}}_]+(?:''[\p{{L}}\p{{N}}_]+)?|[^{WHITESPACE_CHARS}]'"

SCORE_LIST = ", ".join(SCORES)
FINAL_SCORE = " + ".join(SCORES)
FULLY_SCORED = " AND ".join(f"isfinite({score})" for score in SCORES)

GRADED = "(SELECT DISTINCT *, coalesce(full_text, '') AS t FROM graded_essays)"
SUBMISSIONS = "(SELECT DISTINCT *, coalesce(full_text, '') AS t FROM new_essays)"
LATEST_SUBMISSIONS = f"""(
    SELECT * FROM {SUBMISSIONS}
    QUALIFY row_number() OVER (
        PARTITION BY text_id ORDER BY submitted_at DESC, submission_id DESC) = 1)"""
ARCHIVE = "(SELECT DISTINCT * FROM feature_archive)"


def zero_filled(name: str) -> str:
    return f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, 0)"


SCORED_ARCHIVE = f"""(
    SELECT text_id, {SCORE_LIST}, {", ".join(f"{zero_filled(f)} AS {f}" for f in ARCHIVE_FEATURES)}
    FROM {ARCHIVE} WHERE {FULLY_SCORED})"""


def bind_essays(source: str, query: str) -> str:
    """Wrap ``query`` with a CTE that exposes ``source`` as ``essays(text_id, t)``."""
    return f"WITH essays AS {source} SELECT * FROM ({query})"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def strip_punctuation(text: str) -> str:
    return f"regexp_replace({text}, {PUNCTUATION_PATTERN}, '', 'g')"


def grams(items: str, min_n: int, max_n: int, source: str = "essays") -> str:
    """Build a subquery with one row per n-gram of ``items``: ``text_id``, ``n`` and ``gram``."""
    lead_exprs = "".join(f", lead(item, {k}) OVER ahead" for k in range(1, max_n))
    return f"""(
        SELECT text_id, n, array_to_string(run[1:n], ' ') AS gram
        FROM (
            SELECT text_id, run, unnest(range({min_n}, {max_n + 1}))::INT AS n
            FROM (
                SELECT text_id, [item{lead_exprs}] AS run
                FROM (
                    SELECT text_id, unnest(items) AS item, generate_subscripts(items, 1) AS i
                    FROM (SELECT text_id, {items} AS items FROM {source}))
                WINDOW ahead AS (PARTITION BY text_id ORDER BY i)))
        WHERE run[n] IS NOT NULL)"""


def cells(source: str, columns: tuple[str, ...], kept: str = "text_id") -> str:
    """Unpivot ``columns`` into rows of the ``kept`` columns, ``name``, ``place`` and ``v``."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(
        SELECT {kept}, unnest({list(columns)}) AS name,
            unnest(range(1, {len(columns) + 1})) AS place, unnest([{values}]) AS v
        FROM {source})"""


def split_hash(seed: int | str) -> str:
    """Build the seeded hash of ``text_id`` that determines an essay's split or fold."""
    return f"('0x' || left(md5({seed} || ':' || text_id), 8))::BIGINT"


def pearson(x: str, y: str, condition: str = "true") -> str:
    """Build a correlation aggregate filtered by ``condition``; null if either input is constant."""
    filter_clause = f"FILTER ({condition})"
    both_vary = " AND ".join(
        f"min({v}) {filter_clause} < max({v}) {filter_clause}" for v in (x, y)
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) {filter_clause} END"
