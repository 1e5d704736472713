"""Test TF-IDF storage, sparse ridge regression and sketch error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from inkgrade.operators import terms
from inkgrade.plans import fits, profile, vectors_sql
from inkgrade.plans.inputs import graded_essays
from inkgrade.plans.inputs_sql import GRADED, grams
from inkgrade.sources.schemas import SCORES
from tests.brute_force import TrainTestSplit, ridge
from tests.comparing import run_sql, table


def query_all_terms(data_dir: str, min_n: int, max_n: int) -> pd.DataFrame:
    sql = f"""SELECT text_id, prompt_id, n, gram
        FROM {grams(vectors_sql.TERM_TOKENS, min_n, max_n, GRADED)} JOIN {GRADED} USING (text_id)"""
    return run_sql(sql, data_dir).to_pandas()


def test_tfidf_ridge_matches_dense_solution(spark, small_dir, small_blocks):
    split = TrainTestSplit.of(
        pd.read_parquet(f"{small_dir}/graded_essays.parquet"), (), seed=100
    )
    ngrams = query_all_terms(small_dir, 2, 4)
    doc_freq = (
        ngrams[ngrams.text_id.isin(split.ids)].drop_duplicates().gram.value_counts()
    )
    doc_freq = doc_freq[doc_freq.between(50, 0.8 * len(split.ids))]
    term_freq = (
        ngrams[ngrams.gram.isin(doc_freq.index)]
        .groupby(["text_id", "gram"])
        .size()
        .unstack(fill_value=0)
    )
    tfidf = term_freq * (np.log((1 + len(split.ids)) / (1 + doc_freq)) + 1)
    tfidf = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0)
    x = tfidf.reindex(split.ids, fill_value=0).to_numpy()
    test_x = tfidf.reindex(split.held_ids, fill_value=0).to_numpy()
    intercepts, coefficients = ridge(x, split.y, penalty=1)

    result = fits.tfidf_ridge_scoring(spark, small_dir).toPandas().set_index("text_id")
    assert len(result) == len(split.held_ids)
    expected = intercepts + test_x @ coefficients
    np.testing.assert_allclose(
        result.loc[split.held_ids, list(SCORES)], expected, atol=2e-3
    )


@pytest.mark.parametrize(("k", "error"), [(200, 1e-4), (15, 0.02)])
def test_frequent_terms_stay_within_error_bound(spark, odd_dir, small_blocks, k, error):
    if k == profile.TOP_TERMS_LIMIT:
        result = profile.frequent_terms_approx(spark, odd_dir).toPandas()
    else:
        essays_df = graded_essays(spark, odd_dir, "full_text").repartition(5)
        result = terms.frequent_terms(
            essays_df, profile.NGRAM_SIZES, k, error
        ).toPandas()
    for n, ngrams in query_all_terms(odd_dir, 1, 4).groupby("n"):
        top_terms, exact_counts = result[result.n == n], Counter(ngrams.gram)
        top_counts = np.array([exact_counts.pop(term) for term in top_terms.term])
        assert len(top_terms) == k and set(top_terms.total) == {len(ngrams)}
        assert np.abs(top_terms.estimate - top_counts).max() <= error * len(ngrams)
        assert max(exact_counts.values()) - top_counts.min() <= 2 * error * len(ngrams)


def test_approximate_vocabulary_sizes_stay_within_error_bound(spark, odd_dir):
    ngrams = query_all_terms(odd_dir, 1, 4).fillna({"prompt_id": -1})
    groups = pd.concat([ngrams, ngrams.assign(prompt_id=-2)]).groupby(
        ["prompt_id", "n"]
    )
    exact_counts = groups.gram.agg(["size", "nunique"])
    rows = profile.vocabulary_size_approx(spark, odd_dir).collect()
    n_prompts = pd.read_parquet(f"{odd_dir}/graded_essays.parquet").prompt_id.nunique(
        dropna=False
    )
    assert len(rows) == 4 * (n_prompts + 1)
    for row in rows:
        key = (
            -2 if row.whole_corpus else -1 if row.prompt_id is None else row.prompt_id
        ), row.n
        occurrences, n_distinct = (
            exact_counts.loc[key] if key in exact_counts.index else (0, 0)
        )
        assert row.occurrences == occurrences
        assert abs(row.distinct_terms - n_distinct) <= 0.04 * n_distinct


def test_approximate_quantiles_stay_within_rank_error(spark, small_dir):
    archive = pd.read_parquet(f"{small_dir}/feature_archive.parquet").drop_duplicates(
        "text_id"
    )
    rows = profile.feature_quantiles_approx(spark, small_dir).collect()
    assert len(rows) == 64 * 11
    for row in rows:
        values = archive[row.feature].to_numpy(float)
        values = values[np.isfinite(values)]
        assert (
            row.n == len(values) and row.p == row.k / 64 and row["quantile"] in values
        )
        assert (values < row["quantile"]).sum() <= (row.p + 0.001) * row.n + 1
        assert (values <= row["quantile"]).sum() >= (row.p - 0.001) * row.n - 1
