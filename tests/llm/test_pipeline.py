import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from inkgrade.llm import tables
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from inkgrade.session import materialize
from inkgrade.sources.schemas import to_ddl
from tests.llm import corpus

DOCUMENTS_SCHEMA = tables.TABLE_SCHEMAS["documents"]


def make_document(doc_id, words, lang="en"):
    text = " ".join(words)
    return doc_id, text, lang, "source", len(text)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [make_document(n, corpus.generate_words(n, 150)) for n in range(60)]
    # Add a test case for each stage. The email address is fake.
    rows += [
        make_document(n, [f"{word}%%% |" for word in corpus.generate_words(n, 150)])
        for n in range(100, 110)
    ]
    rows += [make_document(110, ["too", "short"]), (111, None, None, None, None)]
    rows += [make_document(120, map(str, range(1000, 1080)), lang=None)]
    rows += [
        rows[0],
        make_document(130, corpus.generate_words(1, 150)),
        make_document(131, corpus.generate_words(2, 147)),
    ]
    rows += [
        make_document(140, [*corpus.generate_words(140, 700), "ann@mail.example.com"])
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus.table(spark, rows, to_ddl(DOCUMENTS_SCHEMA)).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.range(30).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_filters_or_redacts_expected_documents(spark, data_dir):
    docs, ids_by_stage = tables.load(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert dict(docs.dtypes) == DOCUMENTS_SCHEMA
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = list(range(60))
    assert ids_by_stage[0] == [0, *clean_ids, 120, 130, 131, 140]
    assert ids_by_stage[1] == [0, *clean_ids, 130, 131, 140]
    assert ids_by_stage[2] == ids_by_stage[3] == [*clean_ids, 140]
    redacted = docs.where("doc_id = 140").first()
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)


def test_packed_tokens_decode_to_retained_texts(spark, data_dir):
    pieces = (
        corpus_pipeline.run(spark, data_dir).toPandas().sort_values(["doc_id", "piece"])
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(b"".join(ids), TOKEN_ID_DTYPE)[:-1])
        for doc_id, ids in pieces.groupby("doc_id").ids
    }
    expected = {n: corpus.generate_words(n, 150) for n in range(60)}
    expected[140] = [*corpus.generate_words(140, 700), "[EMAIL]"]
    assert decoded == {doc_id: " ".join(words) for doc_id, words in expected.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [(*row, None, None, None) for row in corpus.make_edge_case_rows()]
    rows.append(make_document(50, corpus.generate_words(50, 150)))
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, to_ddl(DOCUMENTS_SCHEMA))
    )
    assert 50 in {row.doc_id for row in stage(spark, docs, data_dir).collect()}
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_language_filter_keeps_unlabelled_corpus(spark, data_dir):
    docs = corpus.table(
        spark,
        [make_document(1, corpus.generate_words(1, 60), lang=None)],
        to_ddl(DOCUMENTS_SCHEMA),
    )
    assert (
        corpus_pipeline.filter_language(spark, docs, data_dir).collect()
        == docs.collect()
    )
