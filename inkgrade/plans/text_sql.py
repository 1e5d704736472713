"""DuckDB SQL for the queries in ``text``. ``*_OF_ESSAYS`` queries read any ``essays`` relation."""

from inkgrade.plans.inputs_sql import (
    GRADED,
    WHITESPACE_CHARS,
    grams,
    bind_essays,
    trim_whitespace,
    strip_punctuation,
    words,
)

PHRASE_ENTRIES = f"""(
    SELECT DISTINCT list_name, lower({trim_whitespace("phrase")}) AS entry
    FROM phrase_lists WHERE entry <> '')"""

_WORDS = f"(SELECT text_id, unnest({words('t')}) AS w FROM essays)"
_PHRASE_WORDS = words(r"lower(regexp_replace(t, '[^\p{L}\p{N}_'']', ' ', 'g'))")

SENTENCES_OF_ESSAYS = rf"""
    SELECT text_id, (generate_subscripts(pieces, 1) - 1)::INT AS sent_no, unnest(pieces) AS sentence
    FROM (
        SELECT text_id, list_filter(
            list_transform(
                string_split(
                    regexp_replace(t, '([.!?]["'')\]]*)[{WHITESPACE_CHARS}]', '\1' || chr(65535), 'g'),
                    chr(65535)),
                lambda piece: {trim_whitespace("piece")}),
            lambda piece: piece <> '') AS pieces
        FROM essays)"""

_PARAGRAPHS = rf"""
    SELECT *, len({words("paragraph")}) AS n_words,
        len(regexp_extract_all(paragraph, '[.!?]+')) AS n_marks
    FROM (
        SELECT text_id, (generate_subscripts(p, 1) - 1)::INT AS par_no, unnest(p) AS paragraph
        FROM (
            SELECT text_id, regexp_extract_all(t, '[^\n-\r\x{{85}}\x{{2028}}\x{{2029}}]+') AS p
            FROM essays))"""

WORD_FEATURES_OF_ESSAYS = f"""
    SELECT text_id, any_value(length(t)) AS char_count, count(w) AS word_count,
        count(DISTINCT w) / nullif(count(w), 0) AS percentage_of_unique_words,
        avg(length(w)) AS word_length_avg
    FROM essays LEFT JOIN {_WORDS} USING (text_id) GROUP BY text_id"""

SENTENCE_FEATURES_OF_ESSAYS = rf"""
    SELECT text_id, coalesce(n, 0) AS sentence_count,
        if(faulty > 0, 1 / n, 0) AS capitalized_mistakes, faulty / n AS lowercase_start_rate,
        length(t) - length({strip_punctuation("t")}) AS punctuation_count,
        punctuation_count / len({words("t")}) / n AS average_punctuation
    FROM essays LEFT JOIN (
        SELECT text_id, count(*) AS n,
            count(*) FILTER (regexp_matches(sentence, '^\p{{Ll}}')) AS faulty
        FROM ({SENTENCES_OF_ESSAYS}) GROUP BY text_id) USING (text_id)"""

PARAGRAPH_FEATURES_OF_ESSAYS = f"""
    SELECT text_id, count(par_no) AS paragraph_count,
        avg(n_marks) AS avg_sentence_count_per_paragraph,
        if(min(n_marks) < 3, 1, 0) AS has_short_paragraphs
    FROM essays LEFT JOIN (SELECT * FROM ({_PARAGRAPHS}) WHERE n_words > 3) USING (text_id)
    GROUP BY text_id"""

REPEAT_RATES_OF_ESSAYS = f"""
    SELECT text_id, max(rate) FILTER (n = 2) AS repeats_bigram_percent,
        max(rate) FILTER (n = 3) AS repeats_trigram_percent,
        max(rate) FILTER (n = 4) AS repeats_fourgram_percent
    FROM essays LEFT JOIN (
        SELECT text_id, n, (count(*) - count(DISTINCT gram)) / count(*) AS rate
        FROM {grams(words("t"), 2, 4)} GROUP BY ALL) USING (text_id)
    GROUP BY text_id"""

_MTLD_FACTORS = """list_reduce(
    list_transform(nullif(tokens, []), lambda w: {'closed': 0, 'n': 1, 'seen': [w]}),
    lambda s, w: if(
        len(list_distinct(s.seen || w.seen)) / (s.n + 1) <= 0.72::DOUBLE,
        {'closed': s.closed + 1, 'n': 0, 'seen': []::VARCHAR[]},
        {'closed': s.closed, 'n': s.n + 1, 'seen': list_distinct(s.seen || w.seen)}))"""

MTLD_OF_ESSAYS = rf"""
    SELECT text_id, n_tokens, avg(coalesce(n_tokens / nullif(factors, 0), n_tokens)) AS mtld
    FROM (
        SELECT *, r.closed + if(r.n > 0, (1 - len(r.seen) / r.n) / 0.28::DOUBLE, 0) AS factors
        FROM (
            SELECT text_id, len(tokens) AS n_tokens, {_MTLD_FACTORS} AS r
            FROM (
                SELECT text_id, unnest([w, list_reverse(w)]) AS tokens
                FROM (
                    SELECT text_id, regexp_extract_all(lower(t), '[\p{{L}}\p{{N}}_]+') AS w
                    FROM essays))))
    GROUP BY ALL"""

PARAGRAPH_SIMILARITY_OF_ESSAYS = rf"""
    WITH paragraphs AS ({_PARAGRAPHS}),
    terms AS (
        SELECT text_id, par_no,
            unnest(regexp_extract_all(lower(paragraph), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
        FROM paragraphs),
    unit AS (
        SELECT text_id, par_no, term,
            count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY text_id, par_no)) AS x
        FROM terms GROUP BY text_id, par_no, term),
    cosines AS (
        SELECT a.text_id, sum(a.x * b.x) AS total
        FROM unit a JOIN unit b
            ON a.text_id = b.text_id AND a.term = b.term AND a.par_no + 1 = b.par_no
        GROUP BY ALL)
    SELECT text_id, coalesce(max(par_no), 0)::BIGINT AS n_pairs,
        coalesce(max(total) / max(par_no), 0) AS avg_cos_similarity
    FROM essays LEFT JOIN paragraphs USING (text_id) LEFT JOIN cosines USING (text_id)
    GROUP BY text_id"""

CONTENT_WORDS_OF_ESSAYS = f"""
    SELECT text_id, count(w) AS word_count, count(w) - count(entry) AS word_count_no_stopwords
    FROM essays LEFT JOIN {_WORDS} USING (text_id)
        LEFT JOIN {PHRASE_ENTRIES} ON list_name = 'stopword' AND entry = w
    GROUP BY text_id"""

_CONNECTIVE_HITS = f"""
    SELECT text_id, list_name, entry AS phrase, count(*) AS n
    FROM {_WORDS} JOIN {PHRASE_ENTRIES} ON list_name = 'connective' AND entry = lower(w) GROUP BY ALL"""

_PHRASAL_VERB_HITS = f"""
    SELECT text_id, list_name, entry AS phrase, len(string_split(lower(t), entry)) - 1 AS n
    FROM essays JOIN {PHRASE_ENTRIES} ON list_name = 'phrasal_verb' AND contains(lower(t), entry)"""

_IS_LINKING_PHRASE = "entry = gram AND list_name = if(n = 2, 'two_word', 'three_word')"

CONNECTIVES_OF_ESSAYS = f"""
    SELECT text_id, count(*) FILTER (n < 10) AS unique_linking_words_count
    FROM essays LEFT JOIN ({_CONNECTIVE_HITS}) USING (text_id) GROUP BY text_id"""

LINKING_PHRASES_OF_ESSAYS = f"""
    SELECT text_id, count(DISTINCT gram) AS linking_phrases_count
    FROM essays LEFT JOIN (
        SELECT * FROM {grams(_PHRASE_WORDS, 2, 3)} JOIN {PHRASE_ENTRIES} ON {_IS_LINKING_PHRASE}
    ) USING (text_id) GROUP BY text_id"""

PHRASAL_VERBS_OF_ESSAYS = f"""
    SELECT text_id, coalesce(sum(n), 0)::BIGINT AS phrasal_verbs_count
    FROM essays LEFT JOIN ({_PHRASAL_VERB_HITS}) USING (text_id) GROUP BY text_id"""

_SPELLCHECKED_WORDS = f"""(
    SELECT text_id, w, w = 'u' OR NOT (
        regexp_full_match(w, '[0-9]+')
        OR w IN (SELECT word FROM spelling_words)
        OR lower(w) IN (SELECT word FROM spelling_words)) AS wrong
    FROM (SELECT text_id, unnest({words(strip_punctuation("t"))}) AS w FROM essays))"""

SPELLING_OF_ESSAYS = f"""
    SELECT text_id, count(w) AS n_words, count(*) FILTER (wrong) AS n_misspelt,
        n_misspelt / nullif(n_words, 0) AS spelling_mistakes_percent
    FROM essays LEFT JOIN {_SPELLCHECKED_WORDS} USING (text_id) GROUP BY text_id"""

ESSAY_SENTENCES = bind_essays(
    GRADED,
    f"SELECT *, len({words('sentence')}) AS n_words FROM ({SENTENCES_OF_ESSAYS})",
)
ESSAY_PARAGRAPHS = bind_essays(GRADED, _PARAGRAPHS)
WORD_FEATURES = bind_essays(GRADED, WORD_FEATURES_OF_ESSAYS)
SENTENCE_FEATURES = bind_essays(GRADED, SENTENCE_FEATURES_OF_ESSAYS)
PARAGRAPH_FEATURES = bind_essays(GRADED, PARAGRAPH_FEATURES_OF_ESSAYS)
NGRAM_REPEAT_RATES = bind_essays(GRADED, REPEAT_RATES_OF_ESSAYS)
LEXICAL_DIVERSITY_MTLD = bind_essays(GRADED, MTLD_OF_ESSAYS)
PARAGRAPH_SIMILARITY = bind_essays(GRADED, PARAGRAPH_SIMILARITY_OF_ESSAYS)
CONTENT_WORD_COUNT = bind_essays(GRADED, CONTENT_WORDS_OF_ESSAYS)
CONNECTIVE_VARIETY = bind_essays(GRADED, CONNECTIVES_OF_ESSAYS)
LINKING_PHRASE_COUNT = bind_essays(GRADED, LINKING_PHRASES_OF_ESSAYS)
PHRASAL_VERB_COUNT = bind_essays(GRADED, PHRASAL_VERBS_OF_ESSAYS)
SPELLING_MISTAKE_RATE = bind_essays(GRADED, SPELLING_OF_ESSAYS)

WORD_NGRAM_COUNTS = f"""
    SELECT n, gram, count(*) AS occurrences, count(DISTINCT text_id) AS n_essays
    FROM {grams(_PHRASE_WORDS, 2, 3, GRADED)} GROUP BY ALL"""

LEXICON_HITS = bind_essays(
    GRADED,
    f"""{_CONNECTIVE_HITS} UNION ALL {_PHRASAL_VERB_HITS} UNION ALL
    SELECT text_id, list_name, entry, count(*)
    FROM {grams(_PHRASE_WORDS, 2, 3)} JOIN {PHRASE_ENTRIES} ON {_IS_LINKING_PHRASE} GROUP BY ALL""",
)

TOP_MISSPELLINGS = bind_essays(
    GRADED,
    f"""SELECT word, row_number() OVER (ORDER BY n DESC, word)::INT AS rank_no, n, n_essays
    FROM (
        SELECT lower(w) AS word, count(*) AS n, count(DISTINCT text_id) AS n_essays
        FROM {_SPELLCHECKED_WORDS} WHERE wrong GROUP BY ALL)
    QUALIFY rank_no <= 200""",
)
