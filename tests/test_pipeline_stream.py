"""Tests for scoring streamed submissions with a saved pipeline. Submissions written here are synthetic."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from inkgrade.pipelines.persistence import load_pipeline, save_pipeline
from inkgrade.pipelines.scoring import select_predictions
from inkgrade.pipelines.stages import predicted
from inkgrade.plans.streams import stream_pipeline_scoring
from inkgrade.scoring import read_latest_essays
from inkgrade.sources.schemas import SCORES


def make_length_based_model(factor: int) -> PipelineModel:
    score_exprs = ", ".join(
        f"{factor}D * length(full_text) AS {predicted(score)}" for score in SCORES
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {score_exprs} FROM __THIS__")]
    )


def write_submissions(path, *submissions: tuple[int, str, str, int]) -> None:
    submission_ids, text_ids, texts, days = zip(*submissions)
    timestamps = [datetime(2024, 9, day, tzinfo=UTC) for day in days]
    columns = "submission_id", "text_id", "full_text", "prompt_id", "submitted_at"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(
            [submission_ids, text_ids, texts, [1] * len(text_ids), timestamps], columns
        ),
        path,
    )


def test_stream_matches_batch_scoring_of_latest_submissions(spark, tiny_dir, tmp_path):
    stream_scores = (
        stream_pipeline_scoring(spark, tiny_dir, str(tmp_path))
        .toPandas()
        .set_index("text_id")
    )
    path = f"{tiny_dir}/new_essays.parquet"
    submissions = pd.read_parquet(path).sort_values(["submitted_at", "submission_id"])
    latest_ids = submissions.groupby("text_id").submission_id.last()
    assert sorted(stream_scores.submission_id.items()) == sorted(latest_ids.items())

    model = load_pipeline(spark, f"{tmp_path}/current_pipeline_scores/pipeline")
    batch_scores = select_predictions(
        model.transform(read_latest_essays(spark, path)), "text_id"
    ).toPandas()
    np.testing.assert_allclose(
        stream_scores.loc[batch_scores.text_id, list(SCORES)],
        batch_scores[list(SCORES)],
    )
    assert batch_scores[list(SCORES)].std().min() > 0.1


def test_restart_upserts_revisions_and_keeps_original_pipeline(spark, tmp_path):
    source_dir = tmp_path / "new_essays.parquet"
    pipeline_path = f"{tmp_path}/saved"

    def run_stream() -> list[tuple]:
        scores_df = stream_pipeline_scoring(
            spark, str(tmp_path), f"{tmp_path}/work", pipeline_path
        )
        return sorted(scores_df.select("text_id", "submission_id", "grammar").collect())

    save_pipeline(spark, make_length_based_model(1), pipeline_path)
    write_submissions(
        source_dir / "1.parquet", (1, "a", "x", 5), (1, "a", "x", 5), (2, "b", "xx", 5)
    )
    assert run_stream() == [("a", 1, 1), ("b", 2, 2)]

    save_pipeline(spark, make_length_based_model(100), pipeline_path)
    revised = (3, "a", "xxx", 6)
    stale = (4, "b", "xxxx", 4)
    new = (5, "c", "", 6)
    write_submissions(source_dir / "2.parquet", revised, stale, new)
    assert run_stream() == [("a", 3, 3), ("b", 2, 2), ("c", 5, 0)]
