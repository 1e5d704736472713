"""DuckDB SQL for the queries in ``tags``. ``*_OF_ESSAYS`` queries read any ``essays`` relation."""

from inkgrade.functions.tags import FEATURE_TAG_PAIRS, pair_column
from inkgrade.plans.inputs_sql import (
    FULLY_SCORED,
    GRADED,
    TOKEN_PATTERN,
    cells,
    bind_essays,
    pearson,
    words,
)
from inkgrade.plans.text_sql import SENTENCES_OF_ESSAYS
from inkgrade.sources.schemas import SCORES

_LEXICON = "(SELECT word, min(tag) AS listed FROM tag_lexicon GROUP BY word)"
_LEXICON_JOINS = f"""
    LEFT JOIN {_LEXICON} written ON written.word = tok
    LEFT JOIN {_LEXICON} lowered ON lowered.word = lower(tok)"""
_BUILTIN_TAG = r"""coalesce(written.listed, lowered.listed, CASE
    WHEN NOT regexp_matches(tok, '[\p{L}\p{N}_]') THEN tok
    WHEN regexp_full_match(tok, '[0-9]+') THEN 'CD'
    WHEN pos > 0 AND regexp_matches(tok, '^\p{Lu}') THEN 'NNP'
    WHEN lower(tok) LIKE '%ing' THEN 'VBG'
    WHEN lower(tok) LIKE '%ed' THEN 'VBD'
    WHEN lower(tok) LIKE '%ly' THEN 'RB'
    WHEN lower(tok) LIKE '%s' THEN 'NNS'
    ELSE 'NN' END)"""

_TAGGED = f"""
    SELECT text_id, sent_no, pos, tok, {_BUILTIN_TAG} AS tag
    FROM (
        SELECT text_id, sent_no, (generate_subscripts(k, 1) - 1)::INT AS pos, unnest(k) AS tok
        FROM (SELECT *, regexp_extract_all(sentence, {TOKEN_PATTERN}) AS k FROM ({SENTENCES_OF_ESSAYS})))
    {_LEXICON_JOINS}"""

_PRETAGGED = "SELECT DISTINCT * FROM tagged_tokens"

_TAG_PAIR_COUNTS = """
    SELECT a.text_id, a.tag AS first_tag, b.tag AS second_tag, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY a.text_id) AS share
    FROM tagged a JOIN tagged b
        ON a.text_id = b.text_id AND a.sent_no = b.sent_no AND a.pos + 1 = b.pos
    WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL
    GROUP BY a.text_id, a.tag, b.tag"""

_NOUN_COUNT = "count(*) FILTER (tag IN ('NN', 'NNS', 'NNP', 'NNPS'))"
_CLASS_RATIOS = f"""
    {_NOUN_COUNT} / nullif(word_count, 0) AS nouns_count,
    count(*) FILTER (tag IN ('JJ', 'JJR', 'JJS')) / nullif(word_count, 0) AS adjectives_count,
    count(*) FILTER (tag LIKE 'VB%') / nullif(word_count, 0) AS verbs_count,
    count(*) FILTER (tag LIKE 'RB%') / nullif(word_count, 0) AS adverbs_count,
    count(*) FILTER (tag = 'MD') / nullif(word_count, 0) AS modal_count,
    count(*) FILTER (tag = 'FW') / nullif(word_count, 0) AS foreign_word_count,
    count(DISTINCT tag) FILTER (tag LIKE 'VB%') / nullif(word_count, 0) AS verb_tense_count_percent,
    articles / nullif({_NOUN_COUNT}, 0) AS articles_count"""

WORD_CLASSES_OF_ESSAYS = f"""
    SELECT text_id, {_CLASS_RATIOS}
    FROM (
        SELECT text_id, len({words("t")}) AS word_count,
            len(list_filter({words("t")}, lambda w: w IN ('a', 'an', 'the'))) AS articles
        FROM essays)
    LEFT JOIN ({_TAGGED}) USING (text_id) GROUP BY text_id, word_count, articles"""

_PAIR_SHARES = ", ".join(
    f"sum(share * (first_tag = '{a}' AND second_tag = '{b}')::INT) AS {pair_column((a, b))}"
    for a, b in FEATURE_TAG_PAIRS
)

TAG_PAIRS_OF_ESSAYS = f"""
    WITH tagged AS ({_TAGGED})
    SELECT text_id, coalesce(sum(n), 0)::BIGINT AS number_of_tags, {_PAIR_SHARES}
    FROM essays LEFT JOIN ({_TAG_PAIR_COUNTS}) USING (text_id) GROUP BY text_id"""

TAG_TOKENS = bind_essays(GRADED, _TAGGED)
WORD_CLASS_RATIOS = bind_essays(GRADED, WORD_CLASSES_OF_ESSAYS)
TAG_PAIR_RATIOS = bind_essays(GRADED, TAG_PAIRS_OF_ESSAYS)

TAG_PAIR_SCREENING = f"""
    WITH essays AS (SELECT * FROM {GRADED} WHERE {FULLY_SCORED}),
    tagged AS ({_TAGGED}),
    pairs AS ({_TAG_PAIR_COUNTS}),
    grid AS (
        SELECT text_id, unnest(kinds, recursive := true)
        FROM (
            SELECT text_id,
                (SELECT list(DISTINCT struct_pack(first_tag, second_tag)) FROM pairs) AS kinds
            FROM (SELECT DISTINCT text_id FROM pairs)))
    SELECT first_tag, second_tag, name AS score, count(share) AS n_essays,
        {pearson("coalesce(share, 0)", "v")} AS r
    FROM grid LEFT JOIN pairs USING (text_id, first_tag, second_tag)
        JOIN {cells("essays", SCORES)} USING (text_id)
    GROUP BY ALL"""

PRETAGGED_PAIR_COUNTS = f"WITH tagged AS ({_PRETAGGED}) {_TAG_PAIR_COUNTS}"

PRETAGGED_PAIR_RATIOS = f"""
    WITH tagged AS ({_PRETAGGED})
    SELECT text_id, coalesce(sum(n), 0)::BIGINT AS number_of_tags, {_PAIR_SHARES}
    FROM (SELECT DISTINCT text_id FROM tagged) LEFT JOIN ({_TAG_PAIR_COUNTS}) USING (text_id)
    GROUP BY text_id"""

PRETAGGED_FEATURES = f"""
    WITH tagged AS ({_PRETAGGED})
    SELECT text_id, word_count, {_CLASS_RATIOS}
    FROM tagged JOIN (
        SELECT text_id, count(*) FILTER (starts_word) AS word_count,
            count(*) FILTER (tok IN ('a', 'an', 'the')) AS articles
        FROM tagged GROUP BY text_id) USING (text_id)
    GROUP BY text_id, word_count, articles"""

TAGGER_AGREEMENT = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY given_tag) AS share
    FROM (
        SELECT tag AS given_tag, {_BUILTIN_TAG} AS own_tag, count(*) AS n,
            count(DISTINCT tok) AS n_distinct
        FROM ({_PRETAGGED}) {_LEXICON_JOINS} WHERE tag IS NOT NULL GROUP BY ALL)"""
