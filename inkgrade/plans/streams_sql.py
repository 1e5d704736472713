"""DuckDB SQL equivalents of the ``streams`` output tables after all input has been processed."""

from inkgrade.plans.evaluation_sql import second_mark_rmse_sql
from inkgrade.plans.inputs_sql import LATEST_SUBMISSIONS, SUBMISSIONS, bind_essays
from inkgrade.plans.jobs_sql import (
    EMBEDDINGS_OF_ESSAYS,
    FEATURE_LIST,
    FEATURES_OF_ESSAYS,
)
from inkgrade.plans.text_sql import SPELLING_OF_ESSAYS

# Alias submission_id as text_id so that per-essay queries return one row per submission.
_ESSAYS_BY_SUBMISSION = f"""(
    SELECT submission_id AS text_id, s.text_id AS essay, t, prompt_id, submitted_at
    FROM {SUBMISSIONS} s)"""

STREAM_ESSAY_FEATURES = f"""
    SELECT text_id AS submission_id, essay AS text_id, {FEATURE_LIST}
    FROM ({bind_essays(_ESSAYS_BY_SUBMISSION, FEATURES_OF_ESSAYS)})"""

STREAM_EMBEDDING_UPSERT = f"""
    SELECT text_id, submission_id, make_timestamp(epoch_us(submitted_at)) AS submitted_at,
        n_submissions, embedding
    FROM ({bind_essays(LATEST_SUBMISSIONS, EMBEDDINGS_OF_ESSAYS)})
        JOIN (SELECT text_id, count(*) AS n_submissions FROM {SUBMISSIONS} GROUP BY text_id)
        USING (text_id)"""

STREAM_DAILY_MCRMSE = second_mark_rmse_sql(
    "make_timestamp(epoch_us(marked_at))::DATE AS utc_day"
)

STREAM_DAILY_PROFILE = f"""
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS utc_day, prompt_id,
        count(*) AS n_submissions, sum(w.n_words)::BIGINT AS n_words,
        sum(w.n_misspelt)::BIGINT AS n_misspelt,
        sum(w.n_misspelt) / nullif(sum(w.n_words), 0) AS misspelt_share
    FROM ({bind_essays(_ESSAYS_BY_SUBMISSION, SPELLING_OF_ESSAYS)}) w JOIN {_ESSAYS_BY_SUBMISSION} USING (text_id)
    GROUP BY ALL"""
