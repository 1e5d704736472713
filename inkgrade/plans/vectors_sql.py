"""DuckDB SQL for the queries in ``vectors``."""

from inkgrade.plans.inputs_sql import (
    ARCHIVE,
    GRADED,
    LATEST_SUBMISSIONS,
    SCORE_LIST,
    SCORED_ARCHIVE,
    cells,
    split_hash,
    grams,
    strip_punctuation,
    zero_filled,
)
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES

TERM_TOKENS = (
    rf"regexp_extract_all(lower({strip_punctuation('t')}), '[\p{{L}}\p{{N}}]{{2,}}')"
)


def is_valid_vector(vector: str, dim: int) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"len({vector}) = {dim} AND {finite_count} = {dim}"


def norm(vector: str) -> str:
    return f"sqrt(list_sum(list_transform({vector}, lambda e: e::DOUBLE * e::DOUBLE)))"


def unit(vector: str) -> str:
    return f"list_transform({vector}, lambda x: x::DOUBLE / greatest({norm(vector)}, 1e-12))"


def _tfidf_sql(essays: str, min_n: int, max_n: int, min_df: int) -> str:
    return f"""
        WITH vocabulary AS (
            SELECT gram, count(DISTINCT text_id) AS df, (SELECT count(*) FROM {GRADED}) AS total
            FROM {grams(TERM_TOKENS, min_n, max_n, GRADED)} GROUP BY gram),
        counts AS (
            SELECT text_id, gram AS term, count(*) AS tf, df,
                count(*) * (ln((1 + total) / (1 + df)) + 1) AS raw
            FROM {grams(TERM_TOKENS, min_n, max_n, essays)} JOIN vocabulary USING (gram)
            WHERE df BETWEEN {min_df} AND 0.8 * total GROUP BY text_id, gram, df, total)
        SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY text_id)) AS weight
        FROM counts"""


TFIDF_TABLE_EXPORT = _tfidf_sql(GRADED, 2, 4, 50)
TFIDF_SHORT_NGRAMS = _tfidf_sql(GRADED, 1, 3, 3)
TFIDF_NEW_ESSAYS = (
    f"SELECT * EXCLUDE (df) FROM ({_tfidf_sql(LATEST_SUBMISSIONS, 2, 4, 50)})"
)

_MIN_MAX_COLUMNS = (*SCORES, *ARCHIVE_FEATURES[:11])
_RESCALED_EXPRS = ", ".join(
    f"""({c} - min({c}) OVER ())
        / coalesce(nullif(max({c}) OVER () - min({c}) OVER (), 0), 1) AS {c}"""
    for c in _MIN_MAX_COLUMNS
)
_FINITE_EXPRS = ", ".join(
    f"if(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in _MIN_MAX_COLUMNS
)

MIN_MAX_SCALE = f"SELECT text_id, {_RESCALED_EXPRS} FROM (SELECT text_id, {_FINITE_EXPRS} FROM {ARCHIVE})"

STANDARD_SCALE = f"""
    WITH sided AS (
        SELECT *, {split_hash(123)} % 10 < 2 AS held_out FROM {cells(SCORED_ARCHIVE, ARCHIVE_FEATURES)}),
    scaler AS (
        SELECT place, avg(v) AS mean, if(min(v) < max(v), stddev_pop(v), NULL) AS deviation
        FROM sided WHERE NOT held_out GROUP BY place)
    SELECT text_id, held_out, list(coalesce((v - mean) / deviation, 0) ORDER BY place) AS scaled
    FROM sided JOIN scaler USING (place) GROUP BY ALL"""

POLYNOMIAL_TERMS = f"""
    SELECT text_id, [1::DOUBLE] || x || flatten(list_transform(
        range(1, 42), lambda i: list_transform(range(i, 42), lambda j: x[i] * x[j]))) AS terms
    FROM (
        SELECT text_id, [{", ".join(map(zero_filled, ARCHIVE_FEATURES[:41]))}] AS x
        FROM {ARCHIVE})"""

MASKED_MEAN_POOL = f"""
    SELECT *, {unit("pooled")} AS embedding
    FROM (
        SELECT text_id, count(v) AS n_tokens,
            [{", ".join(f"coalesce(avg(v[{i}]::DOUBLE), 0)" for i in range(1, 17))}] AS pooled
        FROM (
            SELECT DISTINCT text_id, pos, if(mask = 1 AND {is_valid_vector("vec", 16)}, vec, NULL) AS v
            FROM token_states)
        GROUP BY text_id)"""

UNIT_EMBEDDINGS_WITH_SCORES = f"""
    SELECT text_id, {norm("v")} AS norm, {unit("v")} AS embedding, {SCORE_LIST}
    FROM (SELECT DISTINCT text_id, embedding AS v FROM embedding_archive)
        LEFT JOIN {ARCHIVE} USING (text_id)
    WHERE {is_valid_vector("v", 32)}"""
