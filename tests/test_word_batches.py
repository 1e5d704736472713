"""Test that batched feature extraction for large corpora exactly matches the unbatched path."""

import random

from inkgrade.operators import word_batches
from inkgrade.plans.inputs import build_default_settings, graded_essays
from inkgrade.scoring import load_extractor
from tests.comparing import create_essays_df


def generate_edge_case_texts() -> list[str | None]:
    """Generate synthetic, deliberately garbled texts with characters that engines classify differently."""
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　.!?,'\"()_-`\0",
        *"İΣςßǅ²٣Ⅷé́😀\U0001e4d0Ⱟ",
    ]
    fragments += [
        " ",
        " the ",
        " a ",
        "u",
        "12",
        " The ",
        "ing",
        "ED",
        "ly",
        "s",
        " for example ",
        " can ",
    ]
    rng = random.Random(0)
    return [
        None,
        "",
        " ",
        "\n\n",
        "...",
        *("".join(rng.choices(fragments, k=n)) for n in range(300)),
    ]


def test_batched_features_match_sql_projection(spark, odd_dir, monkeypatch, capsys):
    extractor = load_extractor(spark, build_default_settings(spark, odd_dir))
    essays_df = graded_essays(spark, odd_dir, "full_text").union(
        create_essays_df(spark, generate_edge_case_texts())
    )
    projected_df = extractor.extract(essays_df.coalesce(2))
    expected = sorted(projected_df.collect())

    monkeypatch.setattr(word_batches, "LARGE_TEXT_BYTES", 1000)
    for batch_bytes in (1, 50_000):
        monkeypatch.setattr(word_batches, "BATCH_TEXT_BYTES", batch_bytes)
        batched_df = extractor.extract(essays_df.coalesce(2))
        assert batched_df.dtypes == projected_df.dtypes
        assert sorted(batched_df.collect()) == expected
    batched_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ArrowEvalPython" in plan and "THEN NNP" not in plan
