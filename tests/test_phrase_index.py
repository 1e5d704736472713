"""Tests for matching large phrase lists, using ``str.count`` as the reference."""

import random

import pytest

from inkgrade.__main__ import main
from inkgrade.operators import phrase_index
from inkgrade.operators.phrase_index import PhraseIndex
from inkgrade.operators.phrases import screen_phrases
from inkgrade.sources import store
from tests.comparing import create_essays_df, table


def create_phrases_df(spark, phrases):
    return table(spark, "phrase string", *((phrase,) for phrase in phrases))


def generate_texts_and_phrases(n_phrases: int) -> tuple[list[str], set[str]]:
    """Generate small-alphabet texts and phrases of 1 to 30 characters, many of them self-overlapping."""
    rng, phrases = random.Random(0), set()
    texts = ["".join(rng.choices("aaab (é😀", k=60 * n)) for n in range(20)] + [
        "a" * 99
    ]
    corpus = "".join(texts)
    while len(phrases) < n_phrases:
        start = rng.randrange(len(corpus))
        length = rng.randint(1, 30)
        phrases.add(corpus[start : start + length][:: rng.choice((1, -1))])
    return texts, phrases


def reference_hits(texts: list[str], phrases: set[str]) -> list[tuple]:
    counts = (
        (str(i), p, text.count(p)) for i, text in enumerate(texts) for p in phrases
    )
    return sorted(hit for hit in counts if hit[2])


def find_index_hits(spark, texts, phrases):
    return PhraseIndex.of(create_phrases_df(spark, phrases)).hits(
        create_essays_df(spark, texts), "full_text"
    )


def test_matches_100k_variable_length_phrases_without_shuffle(spark):
    texts, phrases = generate_texts_and_phrases(100_000)
    hits_df = find_index_hits(spark, texts, phrases)
    assert sorted(zip(*hits_df.toArrow().to_pydict().values())) == reference_hits(
        texts, phrases
    )
    assert "Exchange" not in hits_df._jdf.queryExecution().executedPlan().toString()


def test_phrase_list_too_large_to_broadcast_is_sharded(
    spark, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr(phrase_index, "SHARD_BYTES", 200_000)
    monkeypatch.setattr(phrase_index, "TEXT_BLOCK_BYTES", 1000)
    texts, phrases = generate_texts_and_phrases(1000)
    assert sorted(find_index_hits(spark, texts, phrases).collect()) == reference_hits(
        texts, phrases
    )


@pytest.mark.parametrize(("texts", "phrases"), [([], ["a"]), (["a", None], [None, ""])])
def test_empty_texts_or_phrases_return_no_hits(spark, texts, phrases):
    assert find_index_hits(spark, texts, phrases).isEmpty()


def test_screening_normalises_candidates_and_includes_unmatched_phrases(spark):
    essays_df = create_essays_df(
        spark, ["Look up, LOOK UPward; aaaaa", "look  up (or) look up", None]
    )
    candidates = [" Look Up ", "look up", "look", "aa", "(or)", "give in", " ", None]
    assert sorted(
        screen_phrases(essays_df, create_phrases_df(spark, candidates)).collect()
    ) == [
        ("(or)", 1, 1),
        ("aa", 2, 1),
        ("give in", 0, 0),
        ("look", 4, 2),
        ("look up", 3, 2),
    ]


def test_cli_screens_candidate_table(spark, tmp_path):
    create_phrases_df(spark, ["set off"]).write.parquet(f"{tmp_path}/phrases")
    create_essays_df(spark, ["They set off, and set off again."]).write.parquet(
        f"{tmp_path}/essays"
    )
    assert (
        main(["screen", f"{tmp_path}/phrases", f"{tmp_path}/essays", str(tmp_path)])
        == 0
    )
    assert store.read_published(spark, f"{tmp_path}/phrase_counts").collect() == [
        ("set off", 2, 1)
    ]
