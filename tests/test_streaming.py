"""Tests that streams match batch results across arrival orders, micro-batches and restarts."""

import shutil
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from inkgrade.frames import aggregate
from inkgrade.models.scorer import ScoreModel, Scorer, StaleModelsError
from inkgrade.plans import streams, streams_sql, text_sql
from inkgrade.plans.inputs_sql import LATEST_SUBMISSIONS, bind_essays
from inkgrade.scoring import load_extractor
from inkgrade.settings import Settings
from inkgrade.sources.schemas import SCORES
from inkgrade.streaming.intake import DeduplicatingStream, read_stream, make_sum_merge
from tests.comparing import assert_tables_equal, run_sql, table


def run_stream_with_restart(
    spark, query, source: str, tables_dir: str, tmp_path, before_restart=lambda: None
):
    """Run and then restart a query on shuffled, overlapping slices of the ``source`` table."""
    data_dir = shutil.copytree(
        tables_dir, tmp_path / "data", ignore=lambda *_: [f"{source}.parquet"]
    )
    source_dir = data_dir / f"{source}.parquet"
    source_dir.mkdir()
    rows = pq.read_table(f"{tables_dir}/{source}.parquet")
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    pq.write_table(rows[: 2 * len(rows) // 3], source_dir / "first.parquet")
    query(spark, str(data_dir), str(tmp_path / "work"))
    before_restart()
    pq.write_table(rows[len(rows) // 3 :], source_dir / "second.parquet")
    return query(spark, str(data_dir), str(tmp_path / "work")).toArrow()


@pytest.mark.parametrize(
    ("query", "sql", "source"),
    [
        (
            streams.stream_essay_features,
            streams_sql.STREAM_ESSAY_FEATURES,
            "new_essays",
        ),
        (
            streams.stream_embedding_upsert,
            streams_sql.STREAM_EMBEDDING_UPSERT,
            "new_essays",
        ),
        (streams.stream_daily_profile, streams_sql.STREAM_DAILY_PROFILE, "new_essays"),
        (streams.stream_daily_mcrmse, streams_sql.STREAM_DAILY_MCRMSE, "second_marks"),
    ],
    ids=["features", "embeddings", "volume", "errors"],
)
def test_handles_out_of_order_and_duplicate_records_across_restart(
    spark, odd_dir, tmp_path, query, sql, source
):
    assert_tables_equal(
        run_stream_with_restart(spark, query, source, odd_dir, tmp_path),
        run_sql(sql, odd_dir),
    )


def test_csv_ingest_across_restart_matches_single_batch(spark, odd_dir, tmp_path):
    file_stats = run_stream_with_restart(
        spark, streams.stream_csv_ingest, "essay_files", odd_dir, tmp_path
    )
    assert_tables_equal(file_stats, streams.stream_csv_ingest(spark, odd_dir).toArrow())


def test_restarted_stream_keeps_original_models(spark, odd_dir, tmp_path):
    settings = Settings(odd_dir, str(tmp_path / "work"))
    version = load_extractor(spark, settings).version

    def save_models(weight: float) -> None:
        models = dict.fromkeys(SCORES, ScoreModel(0.0, np.array([weight])))
        scorer = Scorer(models, None, version, ("sentence_count",))
        scorer.save(spark, settings.output_path("models"))

    save_models(1.0)
    query = streams.stream_essay_scoring
    actual = run_stream_with_restart(
        spark, query, "new_essays", odd_dir, tmp_path, lambda: save_models(2.0)
    )
    features_sql = bind_essays(LATEST_SUBMISSIONS, text_sql.SENTENCE_FEATURES_OF_ESSAYS)
    expected = run_sql(
        f"SELECT text_id, sentence_count AS syntax FROM ({features_sql})", odd_dir
    )
    assert_tables_equal(actual.select(["text_id", "syntax"]), expected)

    pq.write_table(
        pa.table({"word": ["only"]}), tmp_path / "data" / "spelling_words.parquet"
    )
    with pytest.raises(StaleModelsError):
        query(spark, str(tmp_path / "data"), settings.work_dir)


def test_failed_batches_and_lost_checkpoints_do_not_double_count(spark, tmp_path):
    def count_by_kind(batch_df, commit):
        commit(totals=aggregate(batch_df, "kind", n="count(*)"))

    def fail_while_writing(batch_df, commit):
        commit(
            totals=batch_df.selectExpr(
                "kind", "bigint(raise_error('executor lost')) AS n"
            )
        )

    def append_and_read_stream(*ids: int):
        df = table(
            spark, "id bigint, kind string", *((record_id, "a") for record_id in ids)
        )
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        schema = {"id": "bigint", "kind": "string"}
        return read_stream(spark, f"{tmp_path}/inbox", schema, files_per_batch=1)

    job = DeduplicatingStream(
        f"{tmp_path}/job", "id", count_by_kind, {"totals": make_sum_merge("kind")}
    )
    assert job.catch_up(append_and_read_stream()).read("totals").isEmpty()
    job.catch_up(append_and_read_stream(1, 2, 2))
    with pytest.raises(StreamingQueryException):
        replace(job, process=fail_while_writing).catch_up(append_and_read_stream(2, 3))
    assert job.tables(spark).read("totals").collect() == [("a", 2)]
    assert job.catch_up(append_and_read_stream(0, 3)).read("totals").collect() == [
        ("a", 4)
    ]

    shutil.copytree(tmp_path / "job" / "tables", tmp_path / "moved" / "tables")
    job_without_checkpoint = replace(job, folder=f"{tmp_path}/moved")
    streaming_query = job_without_checkpoint.start(append_and_read_stream(9))
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert job_without_checkpoint.tables(spark).read("totals").collect() == [("a", 5)]
