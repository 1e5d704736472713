"""Tests for physical plan properties that affect performance on a large corpus."""

import re

import pytest

from inkgrade.operators import structure
from inkgrade.operators.copies import deduplicate, map_distinct_essays, anti_join
from inkgrade.operators.lookup import prefilter_by_batch_keys
from inkgrade.plans import evaluation, profile, tags, text
from inkgrade.plans.inputs import (
    build_default_settings,
    graded_essays,
    load_graded_rows,
)
from inkgrade.scoring import load_extractor
from inkgrade.sources.schemas import SCORES


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def test_feature_extraction_reads_each_text_once_and_tags_each_token_once(
    spark, tiny_dir, plan_of
):
    extractor = load_extractor(spark, build_default_settings(spark, tiny_dir))
    plan = plan_of(
        extractor.extract(graded_essays(spark, tiny_dir, "full_text", *SCORES))
    )
    nodes = re.findall(r"^[ :]*[+:]- (\w+)", plan, re.MULTILINE)
    dedup_nodes = [
        "SortAggregate",
        "Sort",
        "Exchange",
        "SortAggregate",
        "Sort",
        "FileScan",
    ]
    assert [node for node in nodes if node != "Project"] == dedup_nodes
    assert plan.count("THEN NNP") == 1


@pytest.mark.parametrize("query", [tags.tag_pair_ratios, tags.word_class_ratios])
def test_tags_each_token_once_with_large_lexicon(
    spark, tiny_dir, plan_of, nothing_fits_broadcast, query
):
    assert plan_of(query(spark, tiny_dir)).count("THEN NNP") == 1


def test_large_table_computes_text_metrics_before_shuffle(
    spark, tiny_dir, tmp_path, plan_of
):
    df = load_graded_rows(spark, tiny_dir, "full_text")
    df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/wide"
    )
    partitioned_df = spark.read.parquet(f"{tmp_path}/wide")
    counts_df = map_distinct_essays(
        partitioned_df, lambda e: structure.measure(e, ["word_count"], "text_id")
    )
    after_shuffle, before_shuffle = plan_of(counts_df).split("Exchange")
    assert "full_text" in before_shuffle and "full_text" not in after_shuffle
    assert counts_df.count() == deduplicate(df).count()


def test_deduplicates_before_join(spark, tiny_dir, plan_of):
    existing_ids_df = spark.range(5).selectExpr("string(id) AS text_id")
    essays_df = graded_essays(spark, tiny_dir, "full_text")
    plan = plan_of(anti_join(essays_df, existing_ids_df.hint("merge"), ["text_id"]))
    assert plan.index("Join") < plan.index("partial_first")


def test_small_batch_prefilters_table_before_shuffle(spark, tiny_dir, plan_of):
    batch_df = spark.range(5).selectExpr("string(id) AS text_id")
    plan = plan_of(
        deduplicate(
            prefilter_by_batch_keys(
                load_graded_rows(spark, tiny_dir, *SCORES), batch_df, "text_id"
            )
        )
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


@pytest.mark.parametrize("query", [profile.score_density, evaluation.mcrmse_by_rater])
def test_score_queries_prune_text_column(spark, tiny_dir, plan_of, query):
    assert "full_text" not in plan_of(query(spark, tiny_dir))


def test_top_word_queries_apply_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(profile.top_words_by_band(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "TakeOrderedAndProject" in plan_of(text.top_misspellings(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        profile.score_histograms,
        profile.score_scatter_bins,
        profile.prompt_profile,
        tags.pretagged_pair_counts,
    ],
)
def test_queries_avoid_cross_joins_and_single_partition_shuffles(
    spark, tiny_dir, plan_of, query
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", plan_of(query(spark, tiny_dir))
    )
