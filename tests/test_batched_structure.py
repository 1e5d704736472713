"""Tests for batched counting of phrasal verbs, paragraphs and sentence starts on large corpora."""

import pytest

from inkgrade.operators import word_batches
from inkgrade.operators.features import FeatureExtractor
from tests.comparing import create_essays_df

FEATURE_NAMES = (
    "phrasal_verbs_count",
    "paragraph_count",
    "avg_sentence_count_per_paragraph",
    "has_short_paragraphs",
    "capitalized_mistakes",
)


@pytest.mark.parametrize(
    ("verbs", "n_found"), [(["give up", "give up on", "go go"], 4), ([], 0)]
)
def test_large_corpus_plan_avoids_higher_order_functions(
    spark, monkeypatch, capsys, verbs, n_found
):
    phrase_rows = [("stopword", "the"), *(("phrasal_verb", verb) for verb in verbs)]
    extractor = FeatureExtractor.of(
        spark.createDataFrame(phrase_rows, "list_name string, phrase string"),
        spark.createDataFrame([("give",)], "word string"),
        spark.createDataFrame([("give", "VB")], "word string, tag string"),
    )
    texts = [
        "Forgive up. GIVE UP on it?! élan.\nToo short.\ngo go go and on...",
        "",
        None,
        " \n",
    ]
    essays = create_essays_df(spark, texts).coalesce(1)
    expected = extractor.extract(essays).select(*FEATURE_NAMES).collect()
    assert expected[0] == (n_found, 2, 2.0, 1, 0.2)

    monkeypatch.setattr(word_batches, "LARGE_TEXT_BYTES", 1)
    batched_df = extractor.extract(essays).select(*FEATURE_NAMES)
    assert batched_df.collect() == expected
    batched_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
