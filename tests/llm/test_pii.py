"""PII detection and redaction tests. All names, addresses, numbers and credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from inkgrade.llm import pii, queries
from inkgrade.llm.gazetteers import load_default_gazetteers
from inkgrade.llm.weak_supervision import LabelModel, fit_classifier
from tests.llm import corpus


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(number: list[int]) -> bool:
    return (
        sum(number[::-2]) + sum(sum(divmod(2 * d, 10)) for d in number[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and is_luhn_valid(digits(v)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}

EXPECTED_REDACTIONS = {
    "😀 write to ann.lee@mail.example.com.": "😀 write to [EMAIL].",
    "from 10.0.0.255, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "pay 4111 1111 1111 1111 or +1 (202) 555-0143": "pay [CARD] or [PHONE]",
    "38.211.12.43 4111111111111111 side by side": "[IP] [CARD] side by side",
    "+1 (202) 555-0143 4111111111111111": "[PHONE] [CARD]",
    "4111111111111111@example.org overlaps": "[EMAIL] overlaps",
    "ann [at] example [dot] org": "[EMAIL]",
    "host 2001:db8::8a2e:370:7334": "host [IP]",
    "call 030 5550143 or (202) 555-0199": "call [PHONE] or [PHONE]",
    "SSN 078-05-1120": "SSN [NATIONAL_ID]",
    "to DE89 3704 0044 0532 0130 00 today": "to [IBAN] today",
    'password=c1f6c02f845bf3028d, token = "0cab398dc11d"': 'password=[SECRET], token = "[SECRET]"',
    "she lives at 221 Baker Street now": "she lives at [ADDRESS] now",
    "ask Dr. Zorbek Quill or Maria Quill": "ask Dr. [NAME] or [NAME]",
}
PII_FREE_TEXTS = [
    "Apache License, Version 2.0. GNU General Public License, version 3.",
    "the number 4111111111111112 at 12:30:45 on 2024-01-15, order 030 5550143",
    "commit 0cab398dc11d1a2a11dc6572c8df8bd228c864f3 and token = your_token_here_123",
    "In 2019 New York had 5 Big Bridges near Victoria Station and St John Street.",
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.SpanClassifier.fit(
        corpus.documents(spark, enumerate([*EXPECTED_REDACTIONS, *PII_FREE_TEXTS]))
    )


def test_redacts_pii_and_preserves_other_text(spark, classifier):
    expected = EXPECTED_REDACTIONS | {
        text: text for text in PII_FREE_TEXTS + corpus.EDGE_CASE_TEXTS
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, PII_FREE_TEXTS[0])]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).selectExpr(
        "*", "text AS original"
    )
    redacted = pii.redact(pii.find_spans(docs, classifier))
    result = redacted.collect()
    assert {row.original: row.text for row in result} == expected
    assert len(result) == len(rows) and {row.start for row in result} == {"extra"}
    assert not corpus.uses_python_udf(redacted) and "Exchange" not in corpus.plan(
        redacted
    )


def test_rule_based_spans_match_reference(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+ (é😀\n0",
        "25",
        "300",
        "1.2.",
        "x@y.z",
        "4111111111111111",
        "+49 30 12345",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        "0001.2.3.4",
    ]
    result = pii.find_spans(
        corpus.documents(spark, enumerate(texts)), classifier
    ).collect()
    for row in result:
        rule_spans = [
            (span.kind, span.start, span.end) for span in row.spans if not span.added
        ]
        assert sorted(rule_spans) == sorted(reference_spans(row.text))
    assert {
        kind for text in texts for kind, _, _ in reference_spans(text)
    } == REFERENCE_RULES.keys()


def test_handles_long_character_runs_and_many_spans(spark, classifier):
    runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a-1" * 60_000,
        "+1" + "(" * 200_000,
    ]
    texts = [*runs, "é a@b.cd " * 20_000, "a@b" + ".c" * 100_000]
    result = pii.redact(
        pii.find_spans(corpus.documents(spark, enumerate(texts)), classifier)
    )
    redacted = [row.text for row in sorted(result.select("doc_id", "text").collect())]
    assert redacted == [*runs, "é [EMAIL] " * 20_000, "[EMAIL]"]


def test_fit_on_empty_input_keeps_priors(spark):
    empty_df = corpus.documents(spark, [])
    untrained = pii.SpanClassifier.fit(empty_df)
    assert set(untrained.reliabilities()["name"].values()) == {0.8}
    assert pii.redact(pii.find_spans(empty_df, untrained)).count() == 0


def test_learns_reliabilities_and_predictive_feature_without_labels():
    rng = np.random.default_rng(0)
    reliability = np.array([0.95, 0.8, 0.65])
    y_true = rng.random(20_000) < 0.4
    is_correct = rng.random((len(y_true), 3)) < reliability
    votes = np.where(is_correct == y_true[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    label_model = LabelModel.fit(votes, np.ones(len(y_true)))
    np.testing.assert_allclose(
        [label_model.share, *label_model.reliability], [0.4, *reliability], atol=0.02
    )

    features = np.column_stack([y_true, rng.random(len(y_true)) < 0.5])
    weights = fit_classifier(label_model, votes, features, np.ones(len(y_true)))
    y_pred = np.column_stack([np.ones(len(y_true)), votes, features]) @ weights > 0
    assert weights[4] > 10 * abs(weights[5])
    assert (y_pred == y_true).mean() >= (
        (label_model.posterior(votes) > 0.5) == y_true
    ).mean()


def test_query_reports_superset_of_reference_spans(spark, small_dir):
    result = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_dir).collect()
    }
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert len(result) == len(docs)
    for doc in docs:
        row, spans = result[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert ("secret" in row.spans) == ("token = " in doc["text"].lower())
        assert not row.spans or re.search("[0-9@]", doc["text"])


def create_lists_with_given_names(spark, names):
    rows = [("given_name", name) for name in names]
    return load_default_gazetteers(spark).union(
        corpus.table(spark, rows, "list_name string, entry string")
    )


def test_gazetteer_contradicted_by_other_labelers_is_downweighted(spark):
    # The thing_word gazetteer wrongly contains a given name, so it votes against those name spans.
    gazetteers = load_default_gazetteers(spark).union(
        spark.sql("SELECT 'thing_word', 'Tove'")
    )
    train_texts = [
        "Dr. Tove Karlsson",
        "Dr. Brynn Karlsson",
        "Dr. Brynn Karlsson",
    ] * 100
    test_docs = corpus.documents(spark, [(0, "met Tove Karlsson")])
    baseline = pii.SpanClassifier.fit(test_docs, gazetteers)
    trained = pii.SpanClassifier.fit(
        corpus.documents(spark, enumerate(train_texts)), gazetteers
    )

    reliabilities = trained.reliabilities()["name"]
    assert (
        reliabilities["gazetteer"] < 0.6
        and min(reliabilities["regex"], reliabilities["context"]) > 0.95
    )
    result = [
        pii.redact(pii.find_spans(test_docs, model, 0.7)).first().text
        for model in (baseline, trained)
    ]
    assert result == ["met Tove Karlsson", "met [NAME]"]


@pytest.mark.parametrize("n_names", [50, 120_000])
def test_name_spans_match_reference_for_small_and_large_gazetteers(spark, n_names):
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklp")
    names = [f"Z{n}".translate(digits_to_letters) for n in range(2 * n_names)]
    known_names = set(names[::2])
    rng = random.Random(0)
    texts = [
        " and ".join(f"{name} Quill" for name in rng.sample(names, 5))
        for _ in range(60)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate([*texts, texts[0], None, ""]))
    )
    gazetteers = create_lists_with_given_names(
        spark, [*known_names, None, f" {names[0].upper()} "]
    )
    classifier = pii.SpanClassifier.fit(docs, gazetteers)
    assert bool(classifier.gazetteers.entries.inline) == (n_names == 50)

    result = pii.find_spans(docs, classifier)
    assert not corpus.uses_python_udf(result) and set(result.columns) == set(
        docs.columns
    )
    rows = result.collect()
    assert len(rows) == 63
    for row in rows:
        expected = [
            m.span()
            for m in re.finditer(r"(\w+) Quill", row.text or "")
            if m[1] in known_names
        ]
        assert [(span.start, span.end) for span in row.spans] == expected
