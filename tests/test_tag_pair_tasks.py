"""Test that partition size stays bounded when counting tag pairs on a growing corpus."""

from inkgrade.frames import aggregate, select
from inkgrade.operators import copies
from inkgrade.operators.tagging import Tagger, tag_pair_shares
from tests.comparing import create_essays_df, table


def test_tokens_per_partition_stay_bounded_as_corpus_grows(spark, monkeypatch):
    monkeypatch.setattr(copies, "TASK_TEXT_BYTES", 1000)
    tagger = Tagger.of(table(spark, "word string, tag string", ("the", "DT")))
    for n_essays in (500, 2000):
        neighbours_df = tagger.tag_neighbours(
            create_essays_df(spark, ["the big dogs"] * n_essays).coalesce(1)
        )
        partition_sizes_df = aggregate(
            select(neighbours_df, task="spark_partition_id()"), "task", n="count(*)"
        )
        assert max(row.n for row in partition_sizes_df.collect()) <= 400
    shares_df = aggregate(
        tag_pair_shares(neighbours_df), "first_tag", "second_tag", "share", n="count(*)"
    )
    assert sorted(shares_df.collect()) == [
        ("DT", "NN", 0.5, 2000),
        ("NN", "NNS", 0.5, 2000),
    ]
