"""Test text features against hand-computed values, and the join fallbacks for large word lists."""

from dataclasses import replace

import pytest

from inkgrade.frames import select
from inkgrade.functions.sql import literal
from inkgrade.operators import structure
from inkgrade.operators.phrases import PhraseLists
from inkgrade.operators.spelling import Dictionary
from inkgrade.operators.tagging import Tagger
from inkgrade.plans import tags, tags_sql, text, text_sql
from inkgrade.plans.inputs import graded_essays
from inkgrade.sources.tables import load
from tests.comparing import assert_tables_equal, create_essays_df, run_sql, table

ESSAYS = [
    "However, I think dogs are nice. They look at the moon! for example, they run.\n\n"
    "In this case the dog and the cat look at a tree. As a result they stand up. We stand up too.",
    "one two",
    "hello",
    "the cat the cat the cat sat down.\n   \nThe cat sat.",
    "u are late; i know i know.",
    None,
]
WORD_LISTS = {
    "stopword": "i the a at are they in this and as we for too up down".split(),
    "connective": ["however", "too", "then", "also", "hello"],
    "two_word": ["i think", "for example"],
    "three_word": ["in this case", "as a result"],
    "phrasal_verb": ["look at", "stand up", "come to"],
}
EXPECTED_FEATURES = {
    "word_count": [37, 2, 1, 11, 7, 0],
    "sentence_count": [6, 1, 1, 2, 1, 0],
    "capitalized_mistakes": [1 / 6, 1, 1, 1 / 2, 1, 0],
    "paragraph_count": [2, 0, 0, 1, 1, 0],
    "avg_sentence_count_per_paragraph": [3, None, None, 1, 1, None],
    "has_short_paragraphs": [0, 0, 0, 1, 1, 0],
    "percentage_of_unique_words": [30 / 37, 1, 1, 6 / 11, 6 / 7, None],
    "unique_linking_words_count": [0, 0, 1, 0, 0, 0],
    "linking_phrases_count": [4, 0, 0, 0, 0, 0],
    "phrasal_verbs_count": [4, 0, 0, 0, 0, 0],
    "word_count_no_stopwords": [23, 2, 1, 8, 4, 0],
    "average_punctuation": [8 / 37 / 6, 0, 0, 2 / 11 / 2, 2 / 7, None],
    "word_length_avg": [3.621622, 3, 5, 3.272727, 2.857143, None],
    "repeats_bigram_percent": [1 / 36, 0, None, 3 / 10, 0, None],
    "avg_cos_similarity": [0.294174, 0, 0, 0, 0, 0],
    "mtld": [30.545556, 2, 1, 4.776316, 7, 0],
    "article_count": [5, 0, 0, 3, 0, 0],
}


def phrase_lists(spark):
    rows = (
        (name, phrase) for name, phrases in WORD_LISTS.items() for phrase in phrases
    )
    return PhraseLists.of(table(spark, "list_name string, phrase string", *rows))


def test_features_match_hand_computed_values(spark):
    features_df = phrase_lists(spark).measure(
        create_essays_df(spark, ESSAYS), list(EXPECTED_FEATURES), "text_id"
    )
    rows = sorted(features_df.collect())
    for name, expected in EXPECTED_FEATURES.items():
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-6), name


def test_mtld_segment_ends_at_exact_threshold(spark):
    tokens_at_threshold = [f"w{i}" for i in (*range(18), *range(7))]
    essays_df = create_essays_df(spark, [" ".join([*tokens_at_threshold, "w0", "w0"])])
    assert structure.measure(essays_df, ["mtld"]).first().mtld == 27 / 2


def test_very_long_essay_is_not_truncated(spark):
    essay = " ".join(f"w{i}" for i in range(100_000)) + " " * 50_000 + ".)" * 50_000
    feature_names = [
        "word_count",
        "sentence_count",
        "mtld",
        "repeats_bigram_percent",
        "paragraph_count",
    ]
    assert structure.measure(
        create_essays_df(spark, [essay]), feature_names
    ).first() == (100_001, 1, 1e5, 0, 1)


def test_tagger_uses_lexicon_then_falls_back_to_rules(spark):
    lexicon_df = table(
        spark, "word string, tag string", ("May", "NNP"), ("may", "VB"), ("may", "MD")
    )
    essays_df = create_essays_df(
        spark, ["Zorbing MAY May, Zorb zorbed 42 zorbly zorbs isn't 4x4"]
    )
    tokens = sorted(Tagger.of(lexicon_df).tag_essays(essays_df).collect())
    assert " ".join(row.tag for row in tokens) == "VBG MD NNP , NNP VBD CD RB NNS NN NN"


def test_spelling_accepts_numbers_and_capitals_but_not_shorthand(spark):
    dictionary = Dictionary.of(
        table(spark, "word string", ("u",), ("see",), ("Paris",))
    )
    checked_df = dictionary.check(
        create_essays_df(spark, ["SEE u, U: paris Paris 8:30 se-e sea"])
    )
    assert sorted(row.word for row in checked_df.filter("misspelt").collect()) == [
        "paris",
        "sea",
        "u",
    ]


def test_empty_phrase_lists_match_nothing(spark):
    lists = PhraseLists.of(table(spark, "list_name string, phrase string"))
    feature_names = [
        "word_count_no_stopwords",
        "linking_phrases_count",
        "phrasal_verbs_count",
    ]
    assert lists.measure(
        create_essays_df(spark, ["look at this"]), feature_names
    ).first() == (3, 0, 0)


def test_sql_literals_round_trip_through_spark(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "100%_\n🙂",
        -1e-300,
        7,
        float("inf"),
    ]
    row = select(
        spark.range(1), **{f"v{i}": literal(v) for i, v in enumerate(values)}
    ).first()
    assert list(row) == values


def test_join_on_large_phrase_lists_matches_reference_sql(spark, odd_dir):
    lists = PhraseLists.of(load(spark, odd_dir, "phrase_lists"), max_inline=10)
    assert lists.inline is None
    hits_df = lists.hits(graded_essays(spark, odd_dir, "full_text"))
    assert_tables_equal(hits_df.toArrow(), run_sql(text_sql.LEXICON_HITS, odd_dir))


def test_large_stop_word_lists_filter_via_join(spark):
    lists = replace(phrase_lists(spark), inline=None)
    words_df = table(spark, "word string", ("the",), ("cat",))
    assert lists.without_stop_words(words_df, "word").collect() == [("cat",)]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (text.spelling_mistake_rate, text_sql.SPELLING_MISTAKE_RATE),
        (tags.tag_tokens, tags_sql.TAG_TOKENS),
    ],
    ids=["spelling", "tagging"],
)
def test_salted_join_on_large_lexicons_matches_reference_sql(
    spark, odd_dir, nothing_fits_broadcast, query, sql, capsys
):
    result_df = query(spark, odd_dir)
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_tables_equal(result_df.toArrow(), run_sql(sql, odd_dir))
