"""DuckDB SQL equivalent of ``selection.f_score_ranking``, which requires no model fitting."""

from inkgrade.plans.inputs_sql import SCORED_ARCHIVE, cells, split_hash, pearson
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES

F_SCORE_RANKING = f"""
    WITH training AS (SELECT * FROM {SCORED_ARCHIVE} WHERE {split_hash(100)} % 10 >= 2),
    explained AS (
        SELECT y.name AS score, x.name AS feature, count(*) AS n,
            coalesce({pearson("x.v", "y.v")}, 0) ** 2 AS r2
        FROM {cells("training", ARCHIVE_FEATURES)} x
            JOIN {cells("training", SCORES)} y USING (text_id)
        GROUP BY ALL),
    ranked AS (
        SELECT score, feature,
            CASE WHEN n < 3 OR r2 <= 1e-24 THEN 0 WHEN 1 - r2 <= 1e-14 THEN 'inf'::DOUBLE
                ELSE r2 / (1 - r2) * (n - 2) END AS f_score,
            row_number() OVER (
                PARTITION BY score ORDER BY printf('%.12g', f_score)::DOUBLE DESC, feature
            )::INT AS rank_no
        FROM explained)
    SELECT *, min(rank_no) OVER (PARTITION BY feature) <= 10 AS in_union FROM ranked"""
