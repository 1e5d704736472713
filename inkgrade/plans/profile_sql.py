"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``profile``."""

from inkgrade.operators.features import feature_names
from inkgrade.plans.inputs_sql import (
    ARCHIVE,
    FINAL_SCORE,
    FULLY_SCORED,
    GRADED,
    cells,
    pearson,
    words,
)
from inkgrade.plans.jobs_sql import FEATURE_TABLE_BUILD
from inkgrade.plans.text_sql import (
    PHRASE_ENTRIES,
    PARAGRAPH_FEATURES,
    SENTENCE_FEATURES,
    WORD_FEATURES,
)
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES

_WITH_FINAL_SCORE = f"""(
    SELECT *, if({FULLY_SCORED}, {FINAL_SCORE}, NULL) AS final_score,
        CASE WHEN final_score >= 28 THEN 'high' WHEN final_score < 10 THEN 'low' END AS band
    FROM {GRADED})"""
_SCORE_VALUES = (
    f"SELECT name AS score, v FROM {cells(GRADED, SCORES)} WHERE isfinite(v)"
)
_UNPIVOTED_ARCHIVE = cells(ARCHIVE, (*SCORES, *ARCHIVE_FEATURES))
_BOTH_FINITE = "isfinite(a.v) AND isfinite(b.v)"
_COUNT_AND_CORRELATION = (
    f"count(*) FILTER ({_BOTH_FINITE}) AS n, {pearson('a.v', 'b.v', _BOTH_FINITE)} AS r"
)

FINAL_SCORE_BANDS = f"""
    SELECT text_id, band, final_score, length(t) AS char_count, full_text
    FROM {_WITH_FINAL_SCORE} WHERE band IS NOT NULL"""

SCORE_HISTOGRAMS = f"""
    WITH marks AS ({_SCORE_VALUES}),
    bins AS (SELECT score, min(v) AS lo, max(v) AS hi FROM marks GROUP BY score)
    SELECT score, bin, lo + bin * (hi - lo) / 9 AS lower_edge,
        lo + (bin + 1) * (hi - lo) / 9 AS upper_edge,
        count(*) FILTER (bin = if(lo = hi, 0, least(8, floor(9 * (v - lo) / (hi - lo))))) AS n
    FROM (SELECT *, unnest(range(9))::INT AS bin FROM bins) JOIN marks USING (score)
    GROUP BY score, bin, lo, hi"""

SCORE_DENSITY = f"""
    WITH marks AS ({_SCORE_VALUES}),
    curves AS (
        SELECT score, min(v) AS lo, max(v) AS hi, stddev_samp(v) * count(*) ** -0.2 AS bandwidth
        FROM marks GROUP BY score HAVING lo < hi),
    grid AS (
        SELECT *, lo + point * (hi - lo) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM curves))
    SELECT score, point, x, bandwidth,
        avg(exp(-0.5 * pow((x - v) / bandwidth, 2))) / bandwidth / sqrt(2 * pi()) AS density
    FROM grid JOIN marks USING (score) GROUP BY score, point, x, bandwidth"""

_INTERPOLATE_TEMPLATE = (
    "s[floor({0})::INT + 1] * (1 - {0} % 1) + s[ceil({0})::INT + 1] * ({0} % 1)"
)


def _letter_values_sql(source: str, char_count_column: str) -> str:
    lengths = cells(
        source, (char_count_column, "word_count", "sentence_count", "paragraph_count")
    )
    return f"""
        WITH sorted AS (
            SELECT name AS measure, count(*) AS n, list(v ORDER BY v) AS s
            FROM {lengths} WHERE v IS NOT NULL GROUP BY name),
        depths AS (
            SELECT *, unnest(generate_series(1, greatest(1, floor(log2(n))::INT - 2)))::INT AS depth
            FROM sorted)
        SELECT measure, depth, n,
            {_INTERPOLATE_TEMPLATE.format("low")} AS lower_value, {_INTERPOLATE_TEMPLATE.format("high")} AS upper_value
        FROM (SELECT *, (n - 1) / 2 ** depth AS low, n - 1 - low AS high FROM depths)"""


LENGTH_LETTER_VALUES = _letter_values_sql(ARCHIVE, "count_chars")

ESSAY_LENGTH_LETTER_VALUES = _letter_values_sql(
    f"""({WORD_FEATURES}) JOIN ({SENTENCE_FEATURES}) USING (text_id)
        JOIN ({PARAGRAPH_FEATURES}) USING (text_id)""",
    "char_count",
)

_SCATTER_VALUES = cells(
    f"{ARCHIVE} WHERE {FULLY_SCORED}",
    ("word_count", "difficult_word_count", "spelling_mistakes_percent"),
    kept=f"{FINAL_SCORE} AS y",
)
_BIN_TEMPLATE = """least(19, coalesce(floor(20 * ({0} - min({0}) OVER axis)
    / nullif(max({0}) OVER axis - min({0}) OVER axis, 0)), 0))::INT"""

SCORE_SCATTER_BINS = f"""
    SELECT name AS feature, x_bin, y_bin, count(*) AS n, avg(v) AS mean_x, avg(y) AS mean_y
    FROM (
        SELECT *, {_BIN_TEMPLATE.format("v")} AS x_bin, {_BIN_TEMPLATE.format("y")} AS y_bin
        FROM {_SCATTER_VALUES} WHERE isfinite(v) WINDOW axis AS (PARTITION BY name))
    GROUP BY ALL"""

TOP_WORDS_BY_BAND = rf"""
    SELECT band, word,
        row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, word)::INT AS rank_no,
        count(*) AS n
    FROM (
        SELECT band,
            unnest(regexp_extract_all(lower(t), '[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}_'']*')) AS word
        FROM (SELECT t, unnest(['all', band]) AS band FROM {_WITH_FINAL_SCORE}))
    WHERE band IS NOT NULL
        AND word NOT IN (SELECT entry FROM {PHRASE_ENTRIES} WHERE list_name = 'stopword')
    GROUP BY band, word QUALIFY rank_no <= 200"""

CORRELATION_MATRIX = f"""
    WITH archive AS {_UNPIVOTED_ARCHIVE}
    SELECT a.name AS column_a, b.name AS column_b, {_COUNT_AND_CORRELATION}
    FROM archive a JOIN archive b USING (text_id) GROUP BY ALL"""

TEXT_FEATURE_CORRELATIONS = f"""
    WITH features AS ({FEATURE_TABLE_BUILD})
    SELECT a.name AS feature, b.name AS score, {_COUNT_AND_CORRELATION}
    FROM {cells("features", feature_names())} a JOIN {cells("features", SCORES)} b USING (text_id)
    GROUP BY ALL"""

FEATURE_COLUMN_PROFILE = f"""
    SELECT name AS column_name, place::INT AS column_no,
        (SELECT count(*) FROM feature_archive) AS n_rows, count(*) AS n_essays,
        count(*) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, stddev_pop(x) AS std_value
    FROM (SELECT *, if(isfinite(v), v, NULL) AS x FROM {_UNPIVOTED_ARCHIVE}) GROUP BY name, place"""

PROMPT_PROFILE = f"""
    SELECT prompt_id, count(*) AS n_essays, median(n_words)::DOUBLE AS median_words,
        count(final_score) AS n_scored, avg(final_score) AS mean_final_score,
        {pearson("n_words", "final_score", "final_score IS NOT NULL")} AS length_score_r
    FROM (SELECT *, len({words("t")}) AS n_words FROM {_WITH_FINAL_SCORE}) GROUP BY prompt_id"""

CORPUS_PROFILE_REPORT = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, count(*) AS n_rows,
        coalesce(sum({total_column}), 0)::DOUBLE AS total FROM ({query})"""
    for section, total_column, query in (
        ("score_histograms", "n", SCORE_HISTOGRAMS),
        ("score_density", "density", SCORE_DENSITY),
        ("length_letter_values", "upper_value", LENGTH_LETTER_VALUES),
        ("score_scatter_bins", "n", SCORE_SCATTER_BINS),
        ("top_words_by_band", "n", TOP_WORDS_BY_BAND),
        ("correlation_matrix", "r", CORRELATION_MATRIX),
    )
)
