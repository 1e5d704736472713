"""Tests for parallel reads of a single CSV file against Python's csv module. All files are synthetic."""

import csv
import gzip
import io
import random
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from inkgrade.__main__ import main
from inkgrade.sources import large_csv, store
from inkgrade.sources.large_csv import UnclosedQuoteError, read_lines_by_split
from inkgrade.sources.schemas import ESSAY
from inkgrade.sources.tables import ingest_with_quarantine, read_csv


def parse_with_csv_module(content: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(content, newline=""))))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*'a,"""\n', "\r\n"]), max_size=40).map("".join),
    st.randoms(),
)
def test_records_are_independent_of_batch_boundaries(content, rng):
    lines = (content + 'x"x\n').encode().split(b"\n")[:-1]
    batch = pa.record_batch(
        {"file": ["f"] * len(lines), "split": [0] * len(lines), "line": lines}
    )
    boundaries = sorted({0, len(lines), *rng.choices(range(len(lines)), k=3)})
    batches = (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
    records = defaultdict(list)
    for fragments in large_csv._split_into_fragments(
        SimpleNamespace(value={("f", 0): (False, 0)}), batches
    ):
        for fragment in fragments.to_pylist():
            records[fragment["record_no"]].append(fragment["text"].decode())
    actual = {
        record_no: parse_with_csv_module("\n".join(parts))
        for record_no, parts in records.items()
    }
    assert actual == {
        n: [record] for n, record in enumerate(parse_with_csv_module(content + 'x"x\n'))
    }


def test_parallel_read_of_single_file_matches_csv_module(spark, tmp_path, small_blocks):
    rng, content = random.Random(7), io.StringIO()
    texts = ["".join(rng.choices('ab ,"\r\n\\é\0﻿', k=n % 40)) for n in range(150)]
    texts += [
        "id,looks like a record\n" * 200,
        '"\n' * 300,
        "\n" * 900,
        "x" * 3000,
        "ends in CR\r",
    ]
    csv.writer(content).writerows(
        [tuple(ESSAY), *((f"{n:03}", t) for n, t in enumerate(texts))]
    )
    content = (
        content.getvalue() + '\n\r\n1e5,a 5" disk\n"b"c,"and\nmore"\nlast,no line end'
    )
    path = tmp_path / "two words+.csv"
    path.write_bytes(content.encode("utf-8-sig"))
    expected = [
        (path.name, record_no, text_id, text or None)
        for record_no, (text_id, text) in enumerate(parse_with_csv_module(content))
    ]
    for split_bytes in (900, None):
        result_df = read_csv(spark, str(path), ESSAY, split_bytes=split_bytes)
        assert sorted(result_df.collect()) == expected[1:]
    partition_ids = (
        read_lines_by_split(spark, str(path), 900)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(set(partition_ids)) > 10


def test_records_are_numbered_per_file_for_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,at\n1,0.5,2024-09-02T10:00:00Z\n,NaN,\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'n,x,at\n"3",-1e3,\n'))
    (tmp_path / "c.csv").write_text("n,x,at")
    result_df = read_csv(
        spark, str(tmp_path), {"at": "timestamp", "n": "bigint"}, {"x": "double"}
    )
    result_df = result_df.selectExpr(
        "file_name", "record_no", "unix_seconds(at)", "n", "string(x)"
    )
    assert sorted(result_df.collect()) == [
        ("a.csv", 1, 1725271200, 1, "0.5"),
        ("a.csv", 2, None, None, "NaN"),
        ("b.csv.gz", 1, None, 3, "-1000.0"),
    ]


@pytest.mark.parametrize(
    ("record", "error", "message"),
    [
        ('b,"never\nclosed\n', UnclosedQuoteError, "record 2 of .* never closes"),
        ("b,1,2\n", PySparkException, "record 2 of .* does not have 2 fields"),
        ("b,one\n", PySparkException, "record 2 of .* has no double as x"),
    ],
)
def test_malformed_record_raises_with_record_number(
    spark, tmp_path, record, error, message
):
    (tmp_path / "bad.csv").write_text("text_id,x\na,1\n" + record)
    with pytest.raises(error, match=message):
        read_csv(
            spark, f"{tmp_path}/bad.csv", {"text_id": "string", "x": "double"}
        ).collect()


def test_cli_ingests_feature_file(spark, tmp_path):
    (tmp_path / "features.csv").write_text('mtld,note,text_id\n71.5,"a\nb",007\n')
    args = [
        f"{tmp_path}/features.csv",
        str(tmp_path),
        "--columns",
        "text_id string, mtld double",
    ]
    assert main(["ingest", *args]) == 0
    stored_df = store.read_published(spark, f"{tmp_path}/records")
    assert stored_df.collect() == [("features.csv", 1, "007", 71.5)]


@pytest.mark.parametrize("split_bytes", [150, None])
def test_quarantines_only_malformed_records(spark, tmp_path, split_bytes):
    text = "line,1\r\n" * 60
    raw_records = [
        f'a,"{text}",1.5',
        f'b,"{text}",many',
        "c,short",
        f'd,"{text}",1,',
        "e,,",
        f'f,"{text}',
    ]
    (tmp_path / "cut.csv").write_bytes(
        "\r\n".join(["text_id,full_text,x", *raw_records]).encode()
    )
    (tmp_path / "sound.csv").write_text("full_text,text_id\nfine,g\n")
    paths = [f"{tmp_path}/cut.csv", f"{tmp_path}/sound.csv"]
    outputs = ingest_with_quarantine(
        spark, paths, f"{tmp_path}/out", ESSAY, {"x": "double"}, split_bytes
    )
    assert sorted(outputs["records"].collect()) == [
        ("cut.csv", 1, "a", text, 1.5),
        ("cut.csv", 5, "e", None, None),
        ("sound.csv", 1, "g", "fine", None),
    ]
    assert sorted(outputs["quarantine"].collect()) == [
        ("cut.csv", 2, "has no double as x", raw_records[1]),
        ("cut.csv", 3, "does not have 3 fields", raw_records[2]),
        ("cut.csv", 4, "does not have 3 fields", raw_records[3]),
        ("cut.csv", 6, "has a quote that never closes", 'f,"line,1'),
    ]
    assert {row[:2]: row.n_records for row in outputs["ledger"].collect()} == {
        ("cut.csv", None): 2,
        ("cut.csv", "has no double as x"): 1,
        ("cut.csv", "does not have 3 fields"): 2,
        ("cut.csv", "has a quote that never closes"): 1,
        ("sound.csv", None): 1,
    }


def test_cli_quarantines_malformed_records_when_flag_is_set(spark, tmp_path):
    (tmp_path / "new.csv").write_text('text_id,full_text\na,whole\nb,"cut off')
    args = ["ingest", f"{tmp_path}/new.csv", str(tmp_path)]
    assert (main(args), main([*args, "--quarantine"])) == (1, 0)
    stored_df = store.read_published(spark, f"{tmp_path}/intake", "records")
    assert stored_df.collect() == [("new.csv", 1, "a", "whole")]
