"""Test queries on small synthetic datasets against hand-calculated expected values."""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkgrade.plans import evaluation, jobs, profile, selection, streams, tags, text
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES, TABLES, to_ddl
from inkgrade.sources.tables import MissingInputError

NAN = float("nan")


@pytest.fixture
def folder(spark, tmp_path):
    """Return a function that writes the input tables as Parquet and returns their directory.

    Omitted columns are null, and omitted tables are written empty.
    """

    def write_tables(**tables: list[dict]) -> str:
        for name, columns in TABLES.items():
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
            table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def assert_rows_equal(df, expected: list[tuple]) -> None:
    def normalize(value):
        if isinstance(value, list | tuple):
            return [normalize(item) for item in value]
        return round(value + 0.0, 9) + 0.0 if type(value) in (int, float) else value

    assert sorted(normalize(df.collect()), key=str) == sorted(
        normalize(expected), key=str
    )


def make_score_row(text_id: str, score: float | None, **overrides) -> dict:
    return {"text_id": text_id, **dict.fromkeys(SCORES, score), **overrides}


def essays(*texts: str | None) -> list[dict]:
    """Build essay rows with IDs a, b, c and so on, duplicating the first row."""
    rows = [
        make_score_row(chr(ord("a") + i), 3.0, full_text=body)
        for i, body in enumerate(texts)
    ]
    return [rows[0], *rows]


def entries(**lists: list[str | None]) -> list[dict]:
    return [
        {"list_name": name, "phrase": phrase}
        for name in lists
        for phrase in lists[name]
    ]


def tokens(
    text_id: str, sent_no: int, *tagged_tokens: tuple[int, str, str | None]
) -> list[dict]:
    sentence_key = {"text_id": text_id, "sent_no": sent_no}
    return [
        sentence_key | {"pos": pos, "tok": tok, "tag": tag, "starts_word": tok != "."}
        for pos, tok, tag in tagged_tokens
    ]


def at(day: int, hour: int) -> datetime:
    return datetime(2024, 9, day, hour, tzinfo=UTC)


def test_essay_sentences(spark, folder):
    data_dir = folder(
        graded_essays=essays(' It is 3.5\nnow?!") Mr. X left', " \n", None)
    )
    expected = [
        ("a", 0, 'It is 3.5\nnow?!")', 4),
        ("a", 1, "Mr.", 1),
        ("a", 2, "X left", 2),
    ]
    assert_rows_equal(text.essay_sentences(spark, data_dir), expected)


def test_essay_paragraphs(spark, folder):
    data_dir = folder(
        graded_essays=essays("Go on... Yes!\r\n\r\n  Go on... Yes!\x0cend", "")
    )
    paragraph = ("Go on... Yes!", 3, 2)
    expected = [
        ("a", 0, *paragraph),
        ("a", 1, " ", 0, 0),
        ("a", 2, *paragraph),
        ("a", 3, "end", 1, 0),
    ]
    assert_rows_equal(text.essay_paragraphs(spark, data_dir), expected)


def test_ngram_counts(spark, folder):
    data_dir = folder(graded_essays=essays("No, no.\nNO it's", "no  no", "no"))
    expected = [
        (2, "no no", 3, 2),
        (2, "no it's", 1, 1),
        (3, "no no no", 1, 1),
        (3, "no no it's", 1, 1),
    ]
    assert_rows_equal(text.word_ngram_counts(spark, data_dir), expected)


def test_lexicon_hits(spark, folder):
    phrase_rows = entries(
        connective=[" So ", "so", None, ""],
        two_word=["so so", "in İzmir"],
        three_word=["so so so", "so so so in"],
        phrasal_verb=["ana"],
        stopword=["in"],
    )
    data_dir = folder(
        graded_essays=essays("So so so, in İzmir bananana"), phrase_lists=phrase_rows
    )
    expected = [
        ("connective", "so", 2),
        ("two_word", "so so", 2),
        ("two_word", "in İzmir".lower(), 1),
    ]
    expected += [("three_word", "so so so", 1), ("phrasal_verb", "ana", 2)]
    assert_rows_equal(text.lexicon_hits(spark, data_dir).drop("text_id"), expected)
    assert_rows_equal(text.linking_phrase_count(spark, data_dir), [("a", 3)])


def test_top_misspellings(spark, folder):
    words = [{"word": word} for word in ("the", "u", "Paris")]
    data_dir = folder(
        graded_essays=essays("Teh t-eh The 42 u U paris", "teh Paris"),
        spelling_words=words,
    )
    assert_rows_equal(
        text.top_misspellings(spark, data_dir),
        [("teh", 1, 3, 2), ("paris", 2, 1, 1), ("u", 3, 1, 1)],
    )


def test_tag_pair_screening(spark, folder):
    cases = [
        ("dog dog", 1.0),
        ("dog dog dogs", 2.0),
        ("dog dogs", 3.0),
        ("dog", 5.0),
        ("dogs dogs", NAN),
    ]
    rows = [
        make_score_row(body, score, full_text=body, syntax=2.0) for body, score in cases
    ]
    result_df = tags.tag_pair_screening(spark, folder(graded_essays=rows))
    expected = [
        ("NN", second_tag, score, 2, None if score == "syntax" else r)
        for second_tag, r in (("NN", -1), ("NNS", 1))
        for score in SCORES
    ]
    assert_rows_equal(result_df, expected)


def test_pretagged_features_and_tagger_agreement(spark, folder):
    rows = tokens(
        "a", 0, (0, "can", "MD"), (1, "go", "VB"), (2, "the", None), (3, "dogs", "NNS")
    )
    rows += tokens(
        "a", 1, (0, "Can", "MD"), (1, "Go", "VB"), (2, "Rex", "VB"), (4, "went", "VBD")
    )
    rows += tokens("b", 0, (0, ".", "."))
    lexicon = [
        {"word": w, "tag": t} for w, t in [("can", "NN"), ("can", "MD"), ("go", "VB")]
    ]
    data_dir = folder(tagged_tokens=rows[::-1] + rows[:2], tag_lexicon=lexicon)

    expected_pairs = [("a", "MD", "VB", 2, 2 / 3), ("a", "VB", "VB", 1, 1 / 3)]
    assert_rows_equal(tags.pretagged_pair_counts(spark, data_dir), expected_pairs)
    ratios_df = tags.pretagged_pair_ratios(spark, data_dir)
    ratios_df = ratios_df.select("text_id", "number_of_tags", "pos_md_vb", "pos_rb_rb")
    assert_rows_equal(ratios_df, [("a", 3, 2 / 3, 0), ("b", 0, None, None)])
    expected_features = [
        ("a", 8, 1 / 8, 0, 4 / 8, 0, 2 / 8, 0, 2 / 8, 1),
        ("b", 0, *[None] * 8),
    ]
    assert_rows_equal(tags.pretagged_features(spark, data_dir), expected_features)
    expected_agreement = [
        ("MD", "MD", 2, 2, 1),
        ("VB", "VB", 2, 2, 2 / 3),
        ("VB", "NNP", 1, 1, 1 / 3),
    ]
    expected_agreement += [
        ("NNS", "NNS", 1, 1, 1),
        ("VBD", "NN", 1, 1, 1),
        (".", ".", 1, 1, 1),
    ]
    assert_rows_equal(tags.tagger_agreement(spark, data_dir), expected_agreement)


def make_submission(
    submission_id: int,
    text_id: str,
    body: str | None,
    submitted_at: datetime,
    prompt_id=None,
) -> dict:
    metadata = {
        "submission_id": submission_id,
        "submitted_at": submitted_at,
        "prompt_id": prompt_id,
    }
    return metadata | {"text_id": text_id, "full_text": body}


def test_score_bands_top_words_and_prompt_profile(spark, folder):
    rows = [
        make_score_row(
            "high", 5.0, grammar=3.0, full_text="The cat's 'cats! 😀 CATS", prompt_id=1
        ),
        make_score_row("edge", 1.5, grammar=2.5, full_text="cat's dog", prompt_id=1),
        make_score_row("low", 1.5, grammar=2.0, full_text=None),
        make_score_row("unscored", 5.0, grammar=NAN, full_text="ant ant ant"),
    ]
    data_dir = folder(graded_essays=rows * 2, phrase_lists=entries(stopword=["THE "]))
    expected_bands = [
        ("high", "high", 28, 23, rows[0]["full_text"]),
        ("low", "low", 9.5, 0, None),
    ]
    assert_rows_equal(profile.final_score_bands(spark, data_dir), expected_bands)
    expected_words = [
        ("all", "ant", 1, 3),
        ("all", "cat's", 2, 2),
        ("all", "cats", 3, 2),
        ("all", "dog", 4, 1),
    ]
    expected_words += [("high", "cats", 1, 2), ("high", "cat's", 2, 1)]
    assert_rows_equal(profile.top_words_by_band(spark, data_dir), expected_words)
    assert_rows_equal(
        profile.prompt_profile(spark, data_dir),
        [(1, 2, 3.5, 2, 19, 1), (None, 2, 1.5, 1, 9.5, None)],
    )


def test_score_density_scatter_bins_and_profile_report(spark, folder):
    graded = [
        make_score_row("a", 3.0, syntax=1.0, full_text="one two"),
        make_score_row("b", 3.0, full_text="two"),
    ]
    cases = [
        ("a", 1.0, 0),
        ("b", 2.0, 96),
        ("c", 2.0, 100),
        ("d", 1.5, 50),
        ("e", None, 999),
    ]
    archive = [
        make_score_row(text_id, score, word_count=n, difficult_word_count=None)
        for text_id, score, n in cases
    ]
    archive[0]["difficult_word_count"] = 7
    data_dir = folder(graded_essays=graded * 2, feature_archive=archive * 2)

    bandwidth = math.sqrt(2) * 2**-0.2
    density = (1 + math.exp(-((2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    endpoints_df = profile.score_density(spark, data_dir).where("point IN (0, 199)")
    assert_rows_equal(
        endpoints_df,
        [("syntax", 0, 1, bandwidth, density), ("syntax", 199, 3, bandwidth, density)],
    )
    expected_bins = [("word_count", 0, 0, 1, 0, 6), ("word_count", 10, 10, 1, 50, 9)]
    expected_bins += [
        ("word_count", 19, 19, 2, 98, 12),
        ("difficult_word_count", 0, 0, 1, 7, 6),
    ]
    assert_rows_equal(profile.score_scatter_bins(spark, data_dir), expected_bins)

    report = {
        row.section: row[1:]
        for row in profile.corpus_profile_report(spark, data_dir).collect()
    }
    assert (report["score_scatter_bins"], report["top_words_by_band"]) == (
        (4, 5),
        (2, 3),
    )
    assert (len(report), report["score_density"][0], report["score_histograms"][1]) == (
        6,
        200,
        12,
    )


def test_second_marks_mcrmse_by_rater_and_by_day(spark, folder):
    marks = [
        make_score_row(
            "a", 4.0, mark_id=1, rater_id=7, marked_at=at(2, 0), cohesion=NAN
        ),
        make_score_row(
            "a", 2.0, mark_id=2, rater_id=7, marked_at=at(2, 23), cohesion=5.0
        ),
        make_score_row("a", 3.0, mark_id=3, marked_at=at(3, 0), cohesion=None),
        make_score_row("unknown", 1.0, mark_id=4, rater_id=8, marked_at=at(4, 0)),
    ]
    data_dir = folder(graded_essays=essays(""), second_marks=marks * 2)
    first_metrics = (2, 2, 1, 1, 1, 1, 1, 7 / 6)
    second_metrics = (1, None, 0, 0, 0, 0, 0, None)
    assert_rows_equal(
        evaluation.mcrmse_by_rater(spark, data_dir),
        [(7, *first_metrics), (None, *second_metrics)],
    )
    expected_by_day = [
        (date(2024, 9, 2), *first_metrics),
        (date(2024, 9, 3), *second_metrics),
    ]
    assert_rows_equal(streams.stream_daily_mcrmse(spark, data_dir), expected_by_day)


def test_streaming_daily_profile_embedding_upsert_and_features(spark, folder):
    rows = [
        make_submission(1, "a", "Dog dog. cat", at(3, 23), 5),
        make_submission(2, "a", "u", at(3, 0), 5),
    ]
    rows += [make_submission(3, "b", None, at(2, 0)), rows[0]]
    token_vectors = {
        "dog": [1.5, 0.0],
        "[UNK]": [0.0, 2.0],
        "[CLS]": [0.0, 0.0],
        "[SEP]": [0.0, 0.0],
    }
    vocabulary = [
        {"piece": piece, "vec": vec + [0.0] * 30}
        for piece, vec in token_vectors.items()
    ]
    data_dir = folder(
        new_essays=rows, spelling_words=[{"word": "dog"}], encoder_vocab=vocabulary
    )

    expected_profile = [
        (date(2024, 9, 3), 5, 2, 4, 2, 0.5),
        (date(2024, 9, 2), None, 1, 0, 0, None),
    ]
    assert_rows_equal(streams.stream_daily_profile(spark, data_dir), expected_profile)
    embeddings_df = streams.stream_embedding_upsert(spark, data_dir)
    embeddings_df = embeddings_df.selectExpr(
        "text_id", "submission_id", "n_submissions", "slice(embedding, 1, 2)"
    )
    assert_rows_equal(embeddings_df, [("a", 1, 2, [0.6, 0.8]), ("b", 3, 1, [0, 0])])
    feature_cols = (
        "sentence_count",
        "capitalized_mistakes",
        "spelling_mistakes_percent",
        "number_of_tags",
    )
    features_df = streams.stream_essay_features(spark, data_dir).select(
        "submission_id", *feature_cols
    )
    assert_rows_equal(
        features_df, [(1, 2, 0.5, 1 / 3, 2), (2, 1, 1, 1, 0), (3, 0, 0, None, 0)]
    )


def test_handles_archive_with_no_scored_essays(spark, folder):
    data_dir = folder(feature_archive=[make_score_row("a", None, word_count=3)])
    assert evaluation.fold_moments(spark, data_dir).isEmpty()
    ranking = selection.f_score_ranking(spark, data_dir).collect()
    assert len(ranking) == 384 and {row.f_score for row in ranking} == {0}
    assert {row.feature for row in ranking if row.in_union} == set(
        sorted(ARCHIVE_FEATURES)[:10]
    )


def test_missing_column_raises_only_when_required(spark, folder):
    data_dir = folder()
    for name in ("graded_essays", "feature_archive", "new_essays"):
        pq.write_table(
            pa.Table.from_pylist([make_score_row("a", 3.0)]),
            f"{data_dir}/{name}.parquet",
        )
    assert evaluation.holdout_split(spark, data_dir).count() == 2
    required_cols = {text.word_features: "full_text", evaluation.fold_moments: "mtld"}
    for query, name in (
        required_cols | {streams.stream_daily_profile: "submitted_at"}
    ).items():
        with pytest.raises(MissingInputError, match=name):
            query(spark, data_dir)


# Expected POS tags from the lexicon below and the suffix rules:
# DT NNS MD RB VB , PRP VBZ . and VBG JJ NNS MD VB NNP !
TAGGED_ESSAY = "The dogs can really run, it seems. Seeing big cats can run Bob!"
LEXICON = {
    "the": "DT",
    "can": "MD",
    "run": "VB",
    "it": "PRP",
    "seems": "VBZ",
    "big": "JJ",
}


def write_essays_with_lexicon(folder, *texts: str | None) -> str:
    lexicon = [
        {"word": word, "tag": tag} for word, tag in (LEXICON | {"und": "FW"}).items()
    ]
    return folder(graded_essays=essays(*texts), tag_lexicon=lexicon)


def test_word_classes_per_word_and_articles_per_noun(spark, folder):
    result_df = tags.word_class_ratios(
        spark, write_essays_with_lexicon(folder, TAGGED_ESSAY, "the cat und dog", None)
    )
    word_classes = (
        "nouns",
        "adjectives",
        "verbs",
        "adverbs",
        "modal",
        "foreign_word",
        "articles",
    )
    result_df = result_df.select(
        "text_id", *(f"{c}_count" for c in word_classes), "verb_tense_count_percent"
    )
    # Essay a has 13 words and 3 distinct verb forms; capitalized articles are not counted.
    expected_a = ("a", 3 / 13, 1 / 13, 4 / 13, 1 / 13, 2 / 13, 0, 0, 3 / 13)
    assert_rows_equal(
        result_df,
        [expected_a, ("b", 2 / 4, 0, 0, 0, 0, 1 / 4, 1 / 2, 0), ("c", *[None] * 8)],
    )


@pytest.mark.parametrize("lexicon_is_small", [True, False])
def test_tag_pairs_do_not_cross_sentence_boundaries(
    spark, folder, request, lexicon_is_small
):
    if not lexicon_is_small:
        request.getfixturevalue("nothing_fits_broadcast")
    result_df = tags.tag_pair_ratios(
        spark, write_essays_with_lexicon(folder, TAGGED_ESSAY, "it it it", "alone")
    )
    row_a, row_b, row_c = (row.asDict() for row in sorted(result_df.collect()))
    # Two sentences of 9 and 7 tokens yield 8 + 6 = 14 tag pairs.
    single_hit_cols = (
        "pos_md_rb",
        "pos_comma_prp",
        "pos_prp_vbz",
        "pos_jj_nns",
        "pos_md_vb",
    )
    zeros = dict.fromkeys(result_df.columns[2:], 0)
    assert len(zeros) == 22
    assert row_a == zeros | {"text_id": "a", "number_of_tags": 14} | dict.fromkeys(
        single_hit_cols, 1 / 14
    )
    assert row_b == zeros | {"text_id": "b", "number_of_tags": 2, "pos_prp_prp": 1}
    assert row_c == dict.fromkeys(zeros) | {"text_id": "c", "number_of_tags": 0}


def test_ngram_repeat_rates(spark, folder):
    data_dir = folder(graded_essays=essays("a b c d a b c d a B", "x x x", None))
    # In essay a, 4 of 9 bigrams, 3 of 8 trigrams and 2 of 7 four-grams repeat an earlier one.
    # Matching is case-sensitive.
    expected = [
        ("a", 4 / 9, 3 / 8, 2 / 7),
        ("b", 1 / 2, 0, None),
        ("c", None, None, None),
    ]
    assert_rows_equal(text.ngram_repeat_rates(spark, data_dir), expected)


def test_essay_length_letter_values(spark, folder):
    data_dir = folder(graded_essays=essays(*("go. " * n for n in range(1, 17))))
    result_df = profile.essay_length_letter_values(spark, data_dir)
    # For the values 1 to 16, the median is 8.5 and the quartiles are 4.75 and 12.25.
    counts_per_sentence = {"char_count": 4, "word_count": 1, "sentence_count": 1}
    expected = [("paragraph_count", depth, 16, 1, 1) for depth in (1, 2)]
    for measure, k in counts_per_sentence.items():
        expected += [
            (measure, 1, 16, 8.5 * k, 8.5 * k),
            (measure, 2, 16, 4.75 * k, 12.25 * k),
        ]
    assert_rows_equal(
        result_df.select("measure", "depth", "n", "lower_value", "upper_value"),
        expected,
    )


def test_text_feature_correlations(spark, folder):
    cases = {
        "a": ("Going.", 1.0),
        "b": ("Goes. Goes.", 3.0),
        "c": ("Got. Got. Got.", 2.0),
    }
    rows = [
        make_score_row(text_id, score, full_text=body)
        for text_id, (body, score) in cases.items()
    ]
    correlations = profile.text_feature_correlations(
        spark, folder(graded_essays=[*rows, rows[0]])
    )
    correlations = {
        row.feature: (row.n, row.r)
        for row in correlations.collect()
        if row.score == "grammar"
    }
    # Deviations from the mean of (-1, 0, 1) and (-1, 1, 0) give a Pearson correlation of 0.5.
    assert len(correlations) == 45 and correlations["modal_count"] == (3, None)
    assert correlations["sentence_count"] == (3, pytest.approx(0.5))
    assert correlations["word_length_avg"] == (3, pytest.approx(-0.5))


def test_upsert_keeps_unchanged_essays_and_recomputes_revised_essays(
    spark, folder, tmp_path
):
    def run_upsert(*submissions: tuple[str, str]):
        rows = [
            {
                "text_id": text_id,
                "full_text": body,
                "submission_id": i,
                "submitted_at": at(2, i),
            }
            for i, (text_id, body) in enumerate(submissions)
        ]
        result_df = jobs.feature_table_upsert(
            spark, folder(new_essays=rows), f"{tmp_path}/work"
        )
        return result_df.select("text_id", "submission_id", "outcome", "sentence_count")

    initial_batch = ("a", "One."), ("b", "One. Two.")
    assert_rows_equal(
        run_upsert(*initial_batch), [("a", 0, "inserted", 1), ("b", 1, "inserted", 2)]
    )
    expected = [("a", 2, "updated", 3), ("b", 1, "kept", 2), ("c", 3, "inserted", 0)]
    assert_rows_equal(
        run_upsert(*initial_batch, ("a", "One. Two. Three."), ("c", "")), expected
    )
