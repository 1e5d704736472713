"""DuckDB SQL for the queries in ``evaluation``."""

from inkgrade.plans.inputs_sql import GRADED, SCORED_ARCHIVE, cells, split_hash
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES


def second_mark_rmse_sql(group_by: str) -> str:
    """Build a query for the per-score RMSE and MCRMSE of second marks, grouped by ``group_by``."""
    rmse_exprs = ", ".join(
        f"""sqrt(avg((m.{s} - e.{s}) ** 2) FILTER (isfinite(m.{s}) AND isfinite(e.{s})))
            AS rmse_{s}""" for s in SCORES
    )
    return f"""
        SELECT *, ({" + ".join(f"rmse_{score}" for score in SCORES)}) / 6 AS mcrmse
        FROM (
            SELECT {group_by}, count(*) AS n_marks, {rmse_exprs}
            FROM (SELECT DISTINCT * FROM second_marks) m JOIN {GRADED} e USING (text_id)
            GROUP BY ALL)"""


HOLDOUT_SPLIT = f"""
    SELECT *, {split_hash("seed")} % 10 < 2 AS held_out
    FROM (SELECT text_id, unnest([123, 100]) AS seed FROM {GRADED})"""

REPEATED_KFOLD = f"""
    SELECT *, ({split_hash("repeat_no")} % 5)::INT AS fold
    FROM (SELECT text_id, unnest([1, 2, 3, 4, 5]) AS repeat_no FROM {GRADED})"""

MCRMSE_BY_RATER = second_mark_rmse_sql("rater_id")

FOLD_MOMENTS = f"""
    WITH centred AS (
        SELECT *, avg(v) OVER (PARTITION BY fold, name) AS mean
        FROM (
            SELECT *, ({split_hash(1)} % 5)::INT AS fold
            FROM {cells(SCORED_ARCHIVE, (*SCORES, *ARCHIVE_FEATURES))}))
    SELECT a.fold, a.name AS column_a, b.name AS column_b, count(*) AS n,
        any_value(a.mean) AS mean_a, any_value(b.mean) AS mean_b,
        sum((a.v - a.mean) * (b.v - b.mean)) AS co_moment
    FROM centred a JOIN centred b ON a.text_id = b.text_id AND a.name <= b.name GROUP BY ALL"""
