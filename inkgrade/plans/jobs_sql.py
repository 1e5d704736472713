"""DuckDB SQL equivalents of the tables built by ``jobs``.

The ``*_OF_ESSAYS`` queries read from whichever relation is bound as ``essays``.
"""

from inkgrade.operators.features import feature_names
from inkgrade.plans import tags_sql, text_sql
from inkgrade.plans.inputs_sql import (
    GRADED,
    SCORE_LIST,
    TOKEN_PATTERN,
    grams,
    bind_essays,
)
from inkgrade.plans.vectors_sql import is_valid_vector, unit

FEATURE_LIST = ", ".join(feature_names())

_FEATURE_GROUPS = (
    text_sql.WORD_FEATURES_OF_ESSAYS,
    text_sql.SENTENCE_FEATURES_OF_ESSAYS,
    text_sql.PARAGRAPH_FEATURES_OF_ESSAYS,
    text_sql.REPEAT_RATES_OF_ESSAYS,
    text_sql.MTLD_OF_ESSAYS,
    text_sql.PARAGRAPH_SIMILARITY_OF_ESSAYS,
    text_sql.CONTENT_WORDS_OF_ESSAYS,
    text_sql.CONNECTIVES_OF_ESSAYS,
    text_sql.LINKING_PHRASES_OF_ESSAYS,
    text_sql.PHRASAL_VERBS_OF_ESSAYS,
    text_sql.SPELLING_OF_ESSAYS,
    tags_sql.WORD_CLASSES_OF_ESSAYS,
    tags_sql.TAG_PAIRS_OF_ESSAYS,
)

FEATURES_OF_ESSAYS = f"""
    SELECT essays.*, {FEATURE_LIST}
    FROM essays {" ".join(f"JOIN ({group}) USING (text_id)" for group in _FEATURE_GROUPS)}"""

EMBEDDINGS_OF_ESSAYS = f"""
    WITH vocabulary AS (SELECT * FROM encoder_vocab WHERE {is_valid_vector("vec", 32)}),
    pieces AS (
        SELECT text_id,
            unnest(['[CLS]'] || regexp_extract_all(lower(t), {TOKEN_PATTERN})[1:1258] || ['[SEP]']) AS piece
        FROM essays),
    pooled AS (
        SELECT text_id, count(*)::INT AS n_tokens,
            [{", ".join(f"avg(coalesce(v[{i}]::DOUBLE, 0))" for i in range(1, 33))}] AS mean
        FROM (
            SELECT text_id, coalesce(vec, (SELECT vec FROM vocabulary WHERE piece = '[UNK]')) AS v
            FROM pieces LEFT JOIN vocabulary USING (piece))
        GROUP BY text_id)
    SELECT essays.*, n_tokens, {unit("mean")} AS embedding
    FROM essays JOIN pooled USING (text_id)"""

FEATURE_TABLE_BUILD = f"""
    SELECT text_id, {SCORE_LIST}, {FEATURE_LIST} FROM ({bind_essays(GRADED, FEATURES_OF_ESSAYS)})"""

EMBEDDING_TABLE_BUILD = f"""
    SELECT text_id, n_tokens, embedding, {SCORE_LIST} FROM ({bind_essays(GRADED, EMBEDDINGS_OF_ESSAYS)})"""

HASHED_EMBEDDINGS = f"""
    WITH essays AS (SELECT *, regexp_extract_all(lower(t), {TOKEN_PATTERN}) AS tokens FROM {GRADED}),
    sums AS (
        SELECT text_id, ('0x' || md5(gram)[:8])::BIGINT % 1024 AS place,
            sum(if(md5(gram)[9] < '8', 1, -1))::DOUBLE AS total
        FROM {grams("tokens", 1, 2)} GROUP BY ALL),
    vectors AS (
        SELECT text_id, list(coalesce(total, 0) ORDER BY place) AS totals
        FROM (SELECT text_id, unnest(range(1024)) AS place FROM essays)
            LEFT JOIN sums USING (text_id, place)
        GROUP BY text_id)
    SELECT text_id, len(tokens) AS n_tokens, {unit("totals")} AS embedding, {SCORE_LIST}
    FROM essays JOIN vectors USING (text_id)"""
