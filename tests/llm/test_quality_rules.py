import math
import random
from collections import Counter

import pytest

from inkgrade.llm import queries, queries_sql, tables
from inkgrade.llm.quality_rules import LikelihoodRatioModel, apply_quality_rules
from tests.llm import corpus

STATISTICS_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
NEUTRAL_MODEL = LikelihoodRatioModel((0,))


def test_statistics_match_hand_computed_values(spark):
    def make_repetitive_text(n_unique):
        return " ".join(["x"] * 25 + [f"w{n}" for n in range(n_unique)])

    cases = {
        None: (0, 0, 0, 0, 0, True),
        "a b c d a b c": (7, 7, 0, 0, 6, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "ab c d a bc d": (6, 8, 0, 0, 0, True),
        "x<y\n \nx<y\n \nx<y\r\n😀 #": (5, 11, 4, 1, 0, True),
        make_repetitive_text(25): (50, 90, 0, 0, 25, False),
        make_repetitive_text(24): (49, 87, 0, 0, 25, True),
        "x " + make_repetitive_text(25): (51, 91, 0, 0, 26, True),
    }
    result = apply_quality_rules(
        corpus.documents(spark, enumerate(cases)), NEUTRAL_MODEL
    ).collect()
    assert {
        row.text: tuple(row[name] for name in STATISTICS_COLUMNS[1:]) for row in result
    } == cases
    assert all(row.kept is not row.base_failed for row in result)


def test_edge_case_rows_match_sql_reference_and_preserve_columns(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (90, " ".join(corpus.generate_words(1, 200_000))),
        (91, "a " * 99_999),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = apply_quality_rules(
        docs, LikelihoodRatioModel.fit(docs, docs.where("doc_id = 90"), 64)
    ).toArrow()
    expected = corpus.run_sql(
        queries_sql.TEXT_STATISTICS, docs.select("doc_id", "text")
    )
    assert corpus.to_row_counter(result.select(STATISTICS_COLUMNS)) == expected
    assert result.column_names.count("kept") == 1 and set(
        result["words"].to_pylist()
    ) == {"extra"}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = " ".join(corpus.generate_words(3, 80))
    docs = corpus.documents(spark, [(1, text), (1, text), (None, text)])
    untrained = LikelihoodRatioModel.fit(docs, docs.limit(0), 16)
    assert untrained == LikelihoodRatioModel.fit(docs.limit(0), docs.limit(0), 16)
    assert [
        (row.log_ratio, row.kept)
        for row in apply_quality_rules(docs, untrained, 0).collect()
    ] == [(0, True)] * 3
    assert apply_quality_rules(docs.limit(0), untrained).count() == 0


def test_scores_match_unhashed_multinomial_reference(spark):
    def ngrams(words):
        return [*words, *zip(words, [*words[1:], None])]

    rng = random.Random(0)
    texts = [rng.choices("abc" if n < 10 else "cde", k=60) for n in range(20)]
    docs = corpus.documents(spark, enumerate(map(" ".join, texts)))
    model = LikelihoodRatioModel.fit(docs, docs.where("doc_id < 5"))
    raw_counts, trusted_counts = (
        Counter(g for words in subset for g in ngrams(words))
        for subset in (texts, texts[:5])
    )
    for row in apply_quality_rules(docs, model).collect():
        ratios = [
            (trusted_counts[g] + 8) / ((raw_counts[g] - 1) / 4 + 8)
            for g in ngrams(texts[row.doc_id])
        ]
        assert row.log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / 120, abs=1e-3
        )


def test_predicts_held_out_labels_without_python_udf_or_shuffle(spark, small_dir):
    docs, labels = (
        tables.load(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = LikelihoodRatioModel.fit(
        docs, tables.trusted(docs, labels.where("doc_id % 3 > 0"))
    )
    scored = apply_quality_rules(docs, model)
    plans = map(corpus.plan, (scored, scored.where("kept")))
    assert (
        len({plan.count("sort_array") for plan in plans}) == 1
    ), "a filter repeats the work"
    assert not corpus.uses_python_udf(scored) and "Exchange" not in corpus.plan(scored)
    held_out = (
        scored.where("n_words >= 50")
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    keep_rate = held_out.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.2


def test_query_matches_sql_reference(spark, tiny_dir):
    result = (
        queries.quality_verdicts(spark, tiny_dir).select(STATISTICS_COLUMNS).toArrow()
    )
    docs = tables.load(spark, tiny_dir, "documents")
    assert corpus.to_row_counter(result) == corpus.run_sql(
        queries_sql.TEXT_STATISTICS, docs
    )
