import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from inkgrade.llm import kneser_ney, queries, tables, trigram_routing, trigram_shards
from inkgrade.llm.kneser_ney import KneserNeyModel, discounts
from inkgrade.llm.perplexity_filter import apply_thresholds, filter_by_perplexity
from tests.llm import corpus


class ReferenceKneserNeyModel:
    """Single-machine reference implementation backed by dictionaries of word tuples."""

    def __init__(self, texts: list[list[str]]):
        self.known = {word for text in texts for word in text}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.sums = {}
        for order in (3, 2, 1):
            count_of_counts = Counter(counts.values())
            self.discounts[order] = discounts(
                [count_of_counts[n] for n in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(word if word in self.known else "<unk>" for word in text),
            "<s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 2)
        )
        next_counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        if ngram[:-1] not in self.sums:
            self.sums[ngram[:-1]] = sum(
                discount[min(n, 3)] for n in next_counts.values()
            ), sum(next_counts.values())
        count, (discount_mass, total) = (
            next_counts.get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (count - discount[min(count, 3)] + discount_mass * backoff_prob) / total

    def perplexity(self, text) -> float:
        ngrams = self.trigrams(text)
        probabilities = list(map(self.probability, ngrams))
        return math.exp(-sum(map(math.log, probabilities)) / len(ngrams))


def test_discounts_match_hand_computed_values():
    assert discounts([100, 50, 20, 10]).tolist() == pytest.approx([0, 0.5, 1.4, 2])
    assert (
        discounts([3, 0, 0, 0]).tolist()
        == discounts([1, 1, 9, 1]).tolist()
        == [0, 0.5, 1, 1.5]
    )


@pytest.mark.parametrize(
    "n, spread", [(0, 1), (500, 3), (100_000, 90_000), (100_000, 1 << 62)]
)
def test_packed_lexsort_matches_numpy(n, spread):
    keys = np.random.default_rng(0).integers(-spread, spread, (4, n))
    keys[0], keys[1] = keys[0] % 2, abs(keys[1])
    assert (trigram_shards.packed_lexsort(keys) == np.lexsort(keys[::-1])).all()


@pytest.mark.parametrize("n_tasks", [1, 20, 2000, 1_000_000])
def test_routing_fan_out_is_bounded_for_any_task_count(n_tasks):
    counts = trigram_shards.counted(
        np.random.default_rng(0).integers(n_tasks, size=(4, 50_000))
    )
    widths = trigram_routing.range_widths(n_tasks)
    cells = trigram_routing.cut(counts, counts[0][0], widths[0], n_tasks, sender=12_345)
    assert (
        len(cells) <= trigram_routing.FAN_OUT and len(widths) <= 3 and widths[-1] == 1
    )
    assert max(cell["task"] for cell in cells) < n_tasks
    np.testing.assert_equal(
        trigram_shards.total(map(trigram_shards.from_cell, cells)), counts
    )


@pytest.mark.parametrize("n_codes", [0, 120, 10**4])
@pytest.mark.parametrize("shard_tokens, probes_per_task", [(10**6, 10**6), (400, 300)])
def test_sharded_perplexities_match_reference_model(
    spark, n_codes, shard_tokens, probes_per_task, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_DOCS_PER_GROUP", 20)
    if n_codes == 120:
        monkeypatch.setattr(trigram_routing, "FAN_OUT", 6)
    texts = [corpus.generate_words(seed, 20 + 5 * seed) for seed in range(50)]
    texts += [["ka"] * 500, ["never", "seen", "ka", "before"], [], ["to"]]
    reference = ReferenceKneserNeyModel(texts[:40])
    for context in [("ka", "to"), ("<s>", "<s>"), ("<unk>", "mi")]:
        vocabulary = [*reference.known, "<unk>", "<s>"]
        assert sum(
            reference.probability((*context, w)) for w in vocabulary
        ) == pytest.approx(1)

    docs = corpus.documents(
        spark, enumerate((" ".join(text).title() for text in texts), -40)
    )
    model = KneserNeyModel.fit(docs.where("doc_id < 0"), n_codes, shard_tokens)
    actual = sorted(model.perplexities(docs, probes_per_task).collect())
    assert [row.n_tokens for row in actual] == [len(text) + 1 for text in texts]
    expected = list(map(reference.perplexity, texts))
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)


def test_rare_words_keep_separate_counts_in_large_vocabulary(spark):
    # Use a synthetic vocabulary too large for 16-bit word ids.
    train_texts = [
        [f"w{n:05}" for n in range(start, start + 100)]
        for start in range(0, 70_000, 100)
    ]
    texts = [train_texts[-1], train_texts[-1][::-1], [f"unseen{n}" for n in range(100)]]
    model = KneserNeyModel.fit(
        corpus.documents(spark, enumerate(map(" ".join, train_texts)))
    )
    scored = model.perplexities(
        corpus.documents(spark, enumerate(map(" ".join, texts)))
    )
    actual = [row.perplexity for row in sorted(scored.collect())]
    assert 1000 * actual[0] < actual[2]
    assert actual == pytest.approx(
        list(map(ReferenceKneserNeyModel(train_texts).perplexity, texts)), rel=1e-5
    )


def test_thresholds_are_computed_per_language(spark):
    rows = [("en", 10.0 * n, False) for n in (1, 2, 3, 4, 5, 6, 7, 8, 8, 10)]
    rows += [(None, 1000.0 * n, n == 9) for n in range(1, 11)] + [("en", None, False)]
    scored = corpus.table(
        spark, rows, "lang string, perplexity double, held_out boolean"
    )
    actual = apply_thresholds(scored, 0.8, 0.99).collect()
    assert {row.perplexity for row in actual if not row.kept} == {100, 10_000, None}
    assert {row.perplexity for row in actual if row.tier == "head" and row.lang} == {
        10,
        20,
        30,
        40,
    }


def test_handles_edge_case_rows_with_empty_trusted_corpus(spark):
    docs = corpus.documents(spark, corpus.make_edge_case_rows(100_000)).selectExpr(
        "*", "string(NULL) AS lang"
    )
    docs = corpus.with_conflicting_columns(docs)
    actual = sorted(filter_by_perplexity(docs, docs.limit(0)).collect())
    assert [(row.doc_id, row.kept) for row in actual] == [
        (n, n >= 4) for n in range(11)
    ]
    assert [row.perplexity for row in actual] == [None] * 4 + [pytest.approx(2)] * 7


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, corpus.make_edge_case_rows()).selectExpr(
        "*", "'en' AS lang"
    )
    assert filter_by_perplexity(docs.limit(0), docs).count() == 0


def test_query_rejects_junk_and_keeps_unseen_prose(spark, small_dir):
    docs, labels = (
        tables.load(spark, small_dir, name) for name in ("documents", "labels")
    )
    unlabelled = docs.join(labels, "doc_id", "left_anti").selectExpr(
        "doc_id", "text RLIKE '%%%|!!| [|] ' AS junk"
    )
    results = queries.perplexity_verdicts(spark, small_dir).join(unlabelled, "doc_id")
    kept_by_junk = results.toPandas().groupby("junk").kept
    assert kept_by_junk.mean()[False] > 0.9 and kept_by_junk.mean()[True] < 0.1


def test_query_matches_reference_model_and_exact_quantiles(spark, tiny_dir):
    docs, labels = (
        tables.load(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    actual = (
        queries.perplexity_verdicts(spark, tiny_dir)
        .join(docs.drop("lang"), "doc_id")
        .toPandas()
    )
    words = actual.text.map(
        lambda text: [word.lower().strip(".,;:") for word in text.split()]
    )
    is_trusted = actual.doc_id.isin(tables.trusted(docs, labels).toPandas().doc_id)
    expected = words.map(
        ReferenceKneserNeyModel(list(words[is_trusted & ~actual.held_out])).perplexity
    )
    np.testing.assert_allclose(actual.perplexity, expected, rtol=1e-5)

    actual["step"] = np.ceil(1000 * np.log(expected))
    for _, group in actual.groupby("lang"):
        quantile_specs = (group.step, 0.8), (group.step[group.held_out], 0.995)
        threshold = max(
            np.quantile(x, q, method="inverted_cdf")
            for x, q in quantile_specs
            if len(x)
        )
        assert (group.kept == (group.step <= threshold)).all()
