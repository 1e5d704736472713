"""Edge-case rows for every table. All data, including the garbled texts, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES, TABLES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t \r\n",
    "word",
    "?!...",
    '. . lower. "Quoted." (Aside!) 3.5 is no end.e.g. this   ',
    "one two three four.\r\n\r\n \r\nOne. Two! Three? four\x0cfive six\x85seven\x0beight",
    "ÉCOLE école école ΛΌΓΟ мир あるく 🙂 ½ ² snake_case don't rock'n'roll 'tis u U 007",
    "a back\\slash, ${spark.master}, `ticks` and 100% of {braces} [here] ^_^ <b>|~",
    "hence " * 10 + "thus " * 9 + "Thus, also.",
    "In fact: in\nfact, IN FACT as a result of as a  result. a a a a a fit in (with) come together",
    "Ended "
    + " ".join(f"w{number}" for number in range(1500))
    + " running quickly cats",
    "the cat " * 700,
]


def _generate_random_texts(count: int) -> list[str]:
    fragments = [
        *"abAB.!?\"')] ,\n\r\t_1é ",
        "the ",
        "in fact ",
        "hence ",
        "a a ",
        ". ",
        "\n\n",
    ]
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(count)]


def _scores(*values: float | None) -> dict:
    return dict(zip(SCORES, values * (len(SCORES) // len(values)), strict=True))


def _make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 10, day, hour, tzinfo=UTC)


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_edge_case_rows() -> dict[str, list[dict]]:
    score_sets = [
        _scores(3.0, 2.5),
        _scores(5.0),
        _scores(1.0),
        _scores(None, 2.0),
        _scores(math.nan),
    ]
    score_sets.append(_scores(4.0, 3.5, math.inf))
    graded_essays = [
        {
            "text_id": f"odd{i}",
            "full_text": text,
            "prompt_id": (None, 1)[i % 2],
            **score_sets[i % 6],
        }
        for i, text in enumerate(EDGE_CASE_TEXTS + _generate_random_texts(40))
    ]
    non_finite_features = {
        "mtld": math.inf,
        "specificity": math.nan,
        "boilerplate": -math.inf,
    }
    return {
        "graded_essays": graded_essays + graded_essays[5:6] * 60,
        "new_essays": _rows(
            "submission_id text_id full_text submitted_at",
            (9001, "revised", "First draft.", _make_timestamp(2)),
            (9003, "revised", "Third draft, same second.", _make_timestamp(20)),
            (9002, "revised", "Second draft.", _make_timestamp(20)),
            (9002, "revised", "Second draft.", _make_timestamp(20)),
            (9004, "emptied", None, _make_timestamp(14, 23)),
            (9005, "emptied", "", _make_timestamp(15)),
            (9007, "late", "Sent first, arrives last.", _make_timestamp(1)),
            (9006, "late", EDGE_CASE_TEXTS[7], _make_timestamp(3)),
        ),
        "second_marks": [
            {
                "mark_id": 9000 + i // 2,
                "text_id": f"odd{i // 6}",
                "marked_at": _make_timestamp(9, 23),
            }
            | score_sets[i // 2 % 6]
            for i in range(48)
        ]
        + [
            {
                "mark_id": 9100,
                "text_id": "odd4",
                "rater_id": 99,
                "marked_at": _make_timestamp(1),
                **score_sets[0],
            }
        ],
        "feature_archive": [
            {"text_id": "blank", **score_sets[0]},
            {"text_id": "unscored", "word_count": 10**6},
            {
                "text_id": "gaps",
                **score_sets[1],
                **dict.fromkeys(ARCHIVE_FEATURES[:40], 1),
                **non_finite_features,
            },
        ],
        "embedding_archive": _rows(
            "text_id embedding",
            ("blank", [0.0] * 32),
            ("gaps", [1.0] * 31 + [None]),
            ("unscored", [2.0] * 32),
            ("unknown", [1e-30] * 32),
            ("endless", [math.inf] * 32),
            ("long", [1.0] * 33),
            ("none", None),
        ),
        "tagged_tokens": _rows(
            "text_id sent_no pos tok tag starts_word",
            ("untagged", 0, 0, "x", None, False),
            *(
                ("endless", 0, p, "the", ("DT", "NN", "VB")[p % 3], True)
                for p in range(1100)
            ),
            *(("gappy", 0, p, "Runs", "VBZ", True) for p in (0, 0, 1, 3, 511, 513)),
        ),
        "token_states": _rows(
            "text_id pos mask vec",
            ("padding", 0, 0, [1.0] * 16),
            ("unsound", 0, 1, [math.nan] * 16),
            ("unsound", 1, 1, [1.0] * 15),
            ("cancels", 0, 1, [1.0] * 16),
            ("cancels", 0, 1, [1.0] * 16),
            ("cancels", 1, 1, [-1.0] * 16),
        ),
        "phrase_lists": _rows(
            "list_name phrase",
            ("connective", " Hence\t"),
            ("connective", "thus"),
            ("connective", "${spark.master},"),
            ("two_word", "in fact"),
            ("two_word", "a a"),
            ("two_word", "as a result"),
            ("three_word", "as a result"),
            ("three_word", "as a result of"),
            ("phrasal_verb", "a a"),
            ("phrasal_verb", "come to"),
            ("phrasal_verb", "fit in (with)"),
            ("phrasal_verb", "back\\slash"),
            ("phrasal_verb", "é"),
            ("stopword", "rock'n'roll"),
            ("unused", "word"),
        ),
        "spelling_words": _rows("word", ("école",), ("Ended",), ("word",), ("word",)),
        "tag_lexicon": _rows(
            "word tag", ("One", "NNP"), ("one", "CD"), ("a", "SYM"), ("b", None)
        ),
    }


def write_tables(source_dir: str, output_dir: Path) -> None:
    rows_by_table = make_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
