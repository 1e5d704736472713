"""Tests that tag-pair candidate features for a large corpus are computed and selected row by row."""

from inkgrade.models.sparse_selection import expand_candidate_columns
from inkgrade.operators import word_batches
from inkgrade.operators.tagging import Tagger
from inkgrade.operators.word_counts import with_pair_shares
from tests.comparing import create_essays_df
from tests.test_word_batches import generate_edge_case_texts


def test_batched_pair_shares_match_unbatched_without_join(spark, monkeypatch, capsys):
    tagger = Tagger.of(
        spark.createDataFrame([("the", "DT"), ("can", "MD")], ["word", "tag"])
    )
    essays_df = create_essays_df(spark, generate_edge_case_texts()).coalesce(2)
    expected = {
        row.text_id: row.pairs for row in with_pair_shares(essays_df, tagger).collect()
    }
    monkeypatch.setattr(word_batches, "LARGE_TEXT_BYTES", 1000)
    batched_df = with_pair_shares(essays_df, tagger)
    assert {row.text_id: row.pairs for row in batched_df.collect()} == expected
    batched_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_expands_selected_candidates_into_columns(spark):
    rows = [
        ("a", {". NN": 0.5, "other": 9.0, "mtld": 2.0}),
        ("b", {}),
        ("c", {"mtld": None}),
    ]
    df = spark.createDataFrame(rows, "text_id string, candidates map<string, double>")
    result_df = expand_candidate_columns(df.coalesce(1), ["mtld", ". NN"])
    assert result_df.columns == ["text_id", "mtld", ". NN"]
    assert sorted(result_df.collect()) == [
        ("a", 2.0, 0.5),
        ("b", 0.0, 0.0),
        ("c", 0.0, 0.0),
    ]
