"""Tests for CSV uploads, list files, validated reads and atomic writes. Uploads are synthetic."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from inkgrade.operators.phrases import build_lexicon_table
from inkgrade.plans import jobs, streams
from inkgrade.sources import essay_csv, list_files, store
from inkgrade.sources.schemas import ESSAY, SCORE_COLUMNS, SCORES
from inkgrade.sources.tables import MissingInputError, publish_csv, read_validated
from inkgrade.streaming.intake import make_sum_merge
from tests.comparing import table

UNGRADED_HEADER = "text_id,full_text\n"
GRADED_HEADER = f"text_id,full_text,{','.join(SCORES)}\r\n"


def parse_csv_contents(spark, *contents: str) -> list:
    uploads_df = table(spark, "file_id bigint, content string", *enumerate(contents))
    return sorted(essay_csv.parse_uploads(uploads_df).collect())


def test_rejects_malformed_records_with_reason(spark):
    rows = parse_csv_contents(
        spark,
        "id,text\na,b",
        UNGRADED_HEADER + 'a\nb,c,d\n,e\n"",f\n \ng,"never\nclosed, ""really""\nh,i\n',
        GRADED_HEADER
        + "a,t,1,2,3,4,5,x\nb,t,1,2,3,4,5,1e1\nc,t,1,2,3,4,5, 3\nd,t,1,2,3,4,5,٣\ne,t",
        "",
        UNGRADED_HEADER,
    )
    assert [row.reason for row in rows] == [
        "unknown header",
        *["wrong number of fields"] * 2,
        *["empty text_id"] * 2,
        "wrong number of fields",
        "unclosed quote",
        *["score is not a number"] * 4,
        "wrong number of fields",
    ]
    assert all(not row.accepted and row.text_id is None and row.record for row in rows)


def test_preserves_text_of_valid_records(spark):
    ungraded_csv = '\ufeff\r\n"text_id",full_text\n\n007, say "hi" \\n\r\n\r\n'
    ungraded_csv += '1E5,"a,\r\n\r\n""b"""\nc,\nd,x\ry'
    graded_csv = GRADED_HEADER + 'e,"",+3.5,-1,,"2",,0.25'
    rows = parse_csv_contents(spark, ungraded_csv, graded_csv)
    assert [(row.record_no, row.text_id, row.full_text) for row in rows] == [
        (1, "007", ' say "hi" \\n'),
        (2, "1E5", 'a,\r\n\r\n"b"'),
        (3, "c", None),
        (4, "d", "x\ry"),
        (1, "e", None),
    ]
    assert [rows[4][score] for score in SCORES] == [3.5, -1, None, 2, None, 0.25]
    assert [row.graded for row in rows] == [False] * 4 + [True]


def test_uploads_round_trip_through_csv_writer(spark, tmp_path):
    rng = random.Random(5)
    essays = [
        (str(i), "".join(rng.choices('ab ,"\r\n\\é', k=i + 1))) for i in range(60)
    ]
    essays.append(("long", 'a "quoted" line\n' * 30_000))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([tuple(ESSAY), *essays])
    (tmp_path / "upload.csv").write_bytes(buffer.getvalue().encode())
    rows = sorted(
        essay_csv.parse_uploads(essay_csv.read_uploads(spark, str(tmp_path))).collect()
    )
    assert [(row.text_id, row.full_text) for row in rows] == essays


def test_stream_ingest_matches_batch_ingest(spark, small_dir, tmp_path):
    records = jobs.essay_csv_ingest(spark, small_dir, str(tmp_path)).collect()
    quarantined = store.read_published(
        spark, f"{tmp_path}/uploads", "quarantine"
    ).collect()
    assert 0 < len(quarantined) == sum(not row.accepted for row in records)
    counts = Counter((row.file_id, row.accepted) for row in records)
    scored_counts = Counter(
        row.file_id for row in records if all(row[s] is not None for s in SCORES)
    )
    file_stats = streams.stream_csv_ingest(spark, small_dir).collect()
    assert (
        len(file_stats)
        == spark.read.parquet(f"{small_dir}/essay_files.parquet").count()
    )
    for file_id, _, *actual in file_stats:
        assert actual == [
            counts[file_id, True],
            counts[file_id, False],
            scored_counts[file_id],
        ]


def test_list_files_round_trip(spark, tmp_path):
    phrases = [
        "c'd",
        'say "a", (b)',
        "back\\x41",
        "two\nlines",
        " A  b ",
        "a  b",
        "",
        "é🙂]",
    ]
    rows = [("odd/name", phrase) for phrase in phrases] + [
        ("plain", "x"),
        ("plain", "x"),
    ]
    lists_df = table(spark, "list_name string, phrase string", *rows, ("empty", None))
    output_dir = list_files.write_list_files(lists_df, str(tmp_path))
    assert len(list(Path(output_dir).glob("*/*.txt"))) == 3
    loaded_df = list_files.read_list_folder(spark, output_dir)
    assert sorted(loaded_df.collect()) == sorted(rows)
    assert ("odd/name", "a  b", 2, 2) in build_lexicon_table(loaded_df).collect()
    empty_dir = list_files.write_list_files(lists_df.limit(0), str(tmp_path))
    assert list_files.read_list_folder(spark, empty_dir).isEmpty()


def test_handwritten_list_files_are_parsed_without_executing_code(spark, tmp_path):
    valid_path, code_path, pairs_path = (
        tmp_path / name for name in ("good.txt", "code.txt", "pairs.txt")
    )
    valid_path.write_text(repr(["fit in (with)", "it's", "'both\"", "no\xa0break"]))
    # Synthetic file that would execute code if it were evaluated.
    code_path.write_text("[print('hello')]")
    pairs_path.write_text("[('MD', 'VB'),\n (',', 'PRP$')]")
    rows = list_files.read_list_files(spark, {"verbs": str(valid_path)}).collect()
    assert [row.phrase for row in rows] == [
        "fit in (with)",
        "it's",
        "'both\"",
        "no\xa0break",
    ]
    assert list_files.read_tag_pairs(spark, str(pairs_path)) == (
        ("MD", "VB"),
        (",", "PRP$"),
    )
    with pytest.raises(PySparkException, match="not a list of quoted strings"):
        list_files.read_list_files(spark, {"verbs": str(code_path)}).collect()


def test_read_validated_resolves_csv_columns_by_name_and_reports_missing_inputs(
    spark, tmp_path
):
    path = tmp_path / "essays.csv"
    path.write_text('full_text,extra,text_id\n" two\nlines, ""quoted"" \\",x,0012\n')
    assert read_validated(spark, str(path), ESSAY).collect() == [
        ("0012", ' two\nlines, "quoted" \\')
    ]
    with pytest.raises(MissingInputError, match="lacks the columns cohesion, syntax"):
        read_validated(spark, str(path), ESSAY | SCORE_COLUMNS)
    with pytest.raises(MissingInputError, match="not found"):
        read_validated(spark, f"{tmp_path}/absent.parquet", ESSAY)


def test_csv_output_has_header(spark, tmp_path):
    output_dir = publish_csv(
        table(spark, "text_id string, mark double", ('a,"b', 1.5)), str(tmp_path)
    )
    (part_file,) = Path(output_dir).glob("*.csv")
    assert part_file.read_text() == 'text_id,mark\n"a,""b",1.5\n'


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert store.read_published(spark, path) is None
    store.publish(spark.range(1), path)
    with pytest.raises(RuntimeError), store.new_version(spark, path) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise RuntimeError("stopped before the commit")
    assert store.read_published(spark, path).count() == 1
    store.publish(spark.range(3), path)
    assert store.read_published(spark, path).count() == 3


def test_incremental_store_compacts_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store.IncrementalStore, "fan_in", 2)

    def open_store() -> store.IncrementalStore:
        return store.IncrementalStore(
            spark, str(tmp_path), {"totals": make_sum_merge("key")}
        )

    for i in range(1, 8):
        df = table(spark, "key int, n bigint", (i % 2, i))
        open_store().append(totals=df, log=df)
    assert sorted(open_store().read("totals").collect()) == [(0, 12), (1, 16)]
    assert sorted(row.n for row in open_store().read("log").collect()) == list(
        range(1, 8)
    )
    assert [
        int(Path(version_dir).name[:9]) for version_dir in open_store().superseded()
    ] == [1, 2, 3, 5]
