"""Language identification tests. All pages and URLs are synthetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from inkgrade.frames import select
from inkgrade.llm import queries, tables, web_pages
from inkgrade.llm.language_id import identify_languages
from inkgrade.llm.language_model import TrigramLanguageModel
from tests.llm import corpus

# Both languages contain "taxi", so that word is ambiguous on its own.
GERMAN = "und nicht taxi"
FRENCH = "les quand taxi"
EITHER = "taxi"
EVIDENCE_SCHEMA = "name string, text string, site string, said string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [("de", GERMAN), ("FR", FRENCH), (None, "unlabelled"), ("de", None)]
    return TrigramLanguageModel.fit(
        corpus.table(spark, rows, "lang string, text string")
    )


def test_declared_language_and_host_only_resolve_ambiguous_text(spark, model):
    rows = [("", GERMAN, "a.example.com", None), ("", FRENCH, "b.other.com", None)] * 30
    cases = {
        "nothing": (EITHER, None, None, "de", False),
        "host": (EITHER, "B.other.com.", None, "fr", True),
        "domain": (EITHER, "new.other.com", None, "fr", True),
        "suffix": (EITHER, "new.fr", None, "fr", True),
        "country": (EITHER, "new.co.at", None, "de", True),
        "markup": (EITHER, None, "fr-CA", "fr", True),
        "text": (f"{GERMAN} {GERMAN}", "b.other.com", "fr", "de", True),
        "foreign": ("совсем другой язык", "a.example.com", "de", "und", False),
        "no letters": ("12 + 3", "a.example.com", "de", "und", False),
    }
    rows += [(name, *case[:3]) for name, case in cases.items()]
    result = identify_languages(
        corpus.table(spark, rows, EVIDENCE_SCHEMA), model, host="site", declared="said"
    )
    predictions = {
        row.name: (row.language, row.kept) for row in result.collect() if row.name
    }
    assert predictions == {name: case[3:] for name, case in cases.items()}


def test_prior_uses_leave_one_out_hierarchical_smoothing(spark, model):
    rows = [("", FRENCH * 9, "a.x.com", None)] * 3 + [
        ("", GERMAN * 9, "b.x.com", None)
    ] * 2
    rows += [("", GERMAN * 9, "y.com", None), ("open", EITHER, "a.x.com", None)]
    docs = corpus.table(spark, rows, EVIDENCE_SCHEMA)
    likelihoods = np.exp(
        docs.where("name = 'open'").select(model.log_likelihoods("text")).first()[0]
    )
    prior = ([3 + 1, 3 + 1, 1] + likelihoods / likelihoods.sum()) / 10
    for other_counts in ([3, 3, 0], [2, 3, 0], [0, 3, 0]):
        prior = (other_counts + 10 * prior) / (sum(other_counts) + 10)
    result = identify_languages(docs, model, host="site").where("name = 'open'").first()
    assert (result.language, result.confidence) == (
        "fr",
        pytest.approx(max(prior * likelihoods) / (prior @ likelihoods)),
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [*corpus.make_edge_case_rows(), (30, f"{FRENCH} " * 200_000)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = identify_languages(docs, model).collect()
    assert len(result) == len(rows) and {row.host for row in result} == {"extra"}
    assert [(row.doc_id, row.language) for row in result if row.kept] == [(30, "fr")]
    assert identify_languages(docs.limit(0), model).count() == 0
    untrained = TrigramLanguageModel.fit(
        docs.selectExpr("text", "string(NULL) AS lang")
    )
    assert identify_languages(docs, untrained).select(
        "language"
    ).distinct().collect() == [("und",)]


def test_extracts_host_declared_language_and_text_from_page(spark):
    rows = [
        (
            "https://me@Shop.example.de:8080/a?b",
            "<HTML dir=ltr LANG='de-AT'><nav>x</nav><p>a&amp;b",
        ),
        (
            "example.fr/x",
            '<meta content="fr" http-equiv="Content-Language">a<script>"</p>" b',
        ),
        (None, None),
    ]
    pages = corpus.table(spark, rows, "url string, html string")
    result = select(
        pages,
        host=web_pages.HOST,
        said=web_pages.DECLARED_LANGUAGE,
        text=f"trim({web_pages.PAGE_TEXT})",
    )
    assert result.collect() == [
        ("Shop.example.de", "de", "a b"),
        ("example.fr", "fr", "a"),
        (None,) * 3,
    ]


def test_accuracy_on_held_out_documents(spark, small_dir):
    docs = tables.load(spark, small_dir, "documents")
    trained = TrigramLanguageModel.fit(docs.where("doc_id % 2 = 0"))
    result = identify_languages(
        docs.where("doc_id % 2 = 1"), trained, host="source"
    ).toPandas()
    assert (result.kept & (result.language == result.lang)).mean() > 0.99


def test_query_covers_pages_and_documents(spark, tiny_dir):
    result = queries.corpus_languages(spark, tiny_dir).toPandas()
    pages = tables.load(spark, tiny_dir, "pages").toPandas().merge(result, on="page_id")
    assert result.doc_id.nunique() == tables.load(spark, tiny_dir, "documents").count()
    assert len(pages) == result.page_id.count() > 0
    assert (
        pages.text_language == [re.search("/(..)/", url)[1] for url in pages.url]
    ).mean() > 0.95


def test_cross_fitting_prevents_label_leakage(spark, small_dir):
    docs = tables.load(spark, small_dir, "documents")
    mislabelled_id = (
        docs.where("lang = 'en' AND n_chars > 1000").orderBy("doc_id").first().doc_id
    )
    docs = select(
        docs, "doc_id", "text", lang=f"if(doc_id = {mislabelled_id}, 'xx', lang)"
    )
    result = identify_languages(docs, TrigramLanguageModel.fit(docs, cross_fitted=True))
    assert result.where(f"doc_id = {mislabelled_id}").first().language == "en"


def test_fit_strips_region_subtags_and_keeps_most_frequent_languages(spark, caplog):
    labels = ["de-AT", " DE_ch", "fr", "fr-CA", "xx", "??", "und"]
    docs = corpus.table(
        spark, [(label, GERMAN) for label in labels], "lang string, text string"
    )
    assert TrigramLanguageModel.fit(docs).languages == ("de", "fr", "xx", "und")
    assert TrigramLanguageModel.fit(docs, max_languages=2).languages == (
        "de",
        "fr",
        "und",
    )
    assert "count as unlabelled" in caplog.text


def reference_trigram_counts(text: str) -> Counter:
    data = [
        byte if byte > 127 or chr(byte).isalpha() else 0
        for byte in f" {text.lower()} ".encode()
    ]
    codes = (a << 16 | b << 8 | c for a, b, c in zip(data, data[1:], data[2:]) if b)
    return Counter(code * 0x9E3779B1 % 2**32 >> 16 for code in codes)


def test_query_matches_python_reference(spark, tiny_dir, tmp_path):
    # Truncate each text to a few letters so that the host prior affects the prediction.
    docs = tables.load(spark, tiny_dir, "documents")
    docs = select(
        docs, "doc_id", "lang", "n_chars", source="lang", text="'e' || left(text, 9)"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tables.load(spark, tiny_dir, "pages").limit(0).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = {
        row.doc_id: row
        for row in queries.corpus_languages(spark, str(tmp_path)).collect()
    }

    docs, counts, text_probs = docs.collect(), defaultdict(Counter), {}
    languages = [*sorted({doc.lang for doc in docs}), "und"]
    fold = {doc: xxh64_intdigest(doc.text.encode(), seed=42) % 2 for doc in docs}
    for doc in docs:
        counts[fold[doc], doc.lang] += reference_trigram_counts(doc.text)
    for doc in docs:
        train_counts, trigrams = (
            counts[1 - fold[doc], lang] for lang in languages[:-1]
        ), reference_trigram_counts(doc.text)
        ratios = (
            [0.9 * 2**16 * n[g] / n.total() + 0.1 for g in trigrams.elements()]
            for n in train_counts
        )
        likelihoods = np.cbrt([*map(np.prod, ratios), 1])
        text_probs[doc] = likelihoods / likelihoods.sum()
    global_prior = (sum(text_probs.values()) + 1) / (len(docs) + len(languages))
    for doc in docs:
        host_counts = sum(
            text_probs[other]
            for other in docs
            if other.source == doc.source and other != doc
        )
        posterior = (host_counts + 10 * global_prior) * text_probs[doc]
        assert result[doc.doc_id].language == languages[posterior.argmax()]
        assert result[doc.doc_id].confidence == pytest.approx(
            max(posterior) / sum(posterior), 1e-4
        )
