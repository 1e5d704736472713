"""Read and write word lists as editable text files of the form ``['ab', "c'd"]``.

The files are parsed as data and never evaluated. Any content other than quoted strings,
brackets, commas and whitespace fails the job.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import select, create_summary_df
from inkgrade.functions import text
from inkgrade.functions.sql import Sql, literal
from inkgrade.functions.tags import TagPair
from inkgrade.sources import store
from inkgrade.sources.tables import require_path

MAX_TAG_PAIRS = 2500

_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_LIST_LINE_PATTERN = rf"(?U)\A(?:{_QUOTED_STRING_PATTERN}|[\[\](),\s\x{{FEFF}}])*+\z"
_HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x"


def _extract_quoted_strings(line: Sql) -> Sql:
    """Extract the quoted strings from a line, unescaping them with Spark's JSON parser."""
    array_text = f"concat('[', array_join({text.find_matches(line, _QUOTED_STRING_PATTERN)}, ','), ']')"
    unicode_escape = literal(r"$1\\u00")
    json_text = f"regexp_replace({array_text}, {literal(_HEX_ESCAPE_PATTERN)}, {unicode_escape})"
    options = """map(
        'allowSingleQuotes', 'true',
        'allowBackslashEscapingAnyCharacter', 'true',
        'allowUnquotedControlChars', 'true',
        'mode', 'FAILFAST')"""
    return f"""if(
        {text.has_match(line, _LIST_LINE_PATTERN)},
        from_json({json_text}, 'array<string>', {options}),
        raise_error(concat('not a list of quoted strings: ', {line})))"""


def write_list_files(phrase_lists: DataFrame, path: str) -> str:
    """Write one file per ``list_name``, one entry per line, and return the output directory."""
    entries = phrase_lists.filter("phrase IS NOT NULL")
    quoted_phrase = text.without("to_json(array(phrase))", r"\A\[|\]\z")
    entry_lines = select(
        entries, "list_name", place="1", line=f"concat({quoted_phrase}, ',')"
    )
    bracket_lines = (
        select(phrase_lists, "list_name")
        .distinct()
        .selectExpr("list_name", "stack(2, 0, '[', 2, ']') AS (place, line)")
    )
    lines = entry_lines.unionByName(bracket_lines).repartition("list_name")
    sorted_lines = lines.sortWithinPartitions("list_name", "place", "line").drop(
        "place"
    )
    with store.new_version(phrase_lists.sparkSession, path) as version_dir:
        sorted_lines.write.partitionBy("list_name").text(version_dir)
    return version_dir


def _entries(lines: DataFrame, list_name: Sql) -> DataFrame:
    return select(
        lines,
        list_name=list_name,
        phrase=f"explode({_extract_quoted_strings('value')})",
    )


def read_list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``list_name`` and raw ``phrase`` rows from the output of ``write_list_files``."""
    require_path(spark, folder)
    if not store.exists(spark, f"{folder}/list_name=*"):
        return create_summary_df(spark, [], "list_name string, phrase string")
    lines = spark.read.schema("value string, list_name string").text(folder)
    return _entries(lines, "coalesce(list_name, '')")


def read_list_files(spark: SparkSession, paths_by_name: dict[str, str]) -> DataFrame:
    """Read ``list_name`` and raw ``phrase`` rows from one file per list name."""
    for path in paths_by_name.values():
        require_path(spark, path)
    list_dfs = (
        _entries(spark.read.text(path), literal(name))
        for name, path in paths_by_name.items()
    )
    return reduce(DataFrame.unionByName, list_dfs)


def read_default_lists(spark: SparkSession) -> DataFrame:
    """Read ``list_name`` and ``phrase`` rows from the English lists bundled in ``lists/``."""
    lines = (
        (file.name.removesuffix(".txt"), line)
        for file in resources.files("inkgrade").joinpath("lists").iterdir()
        for line in file.read_text(encoding="utf-8").splitlines()
    )
    return _entries(
        create_summary_df(spark, lines, "list_name string, value string"), "list_name"
    )


def write_tag_pairs(spark: SparkSession, pairs: Sequence[TagPair], path: str) -> None:
    """Write tag pairs in the format ``read_tag_pairs`` expects. ``path`` must not exist yet."""
    lines = "".join(
        f"({json.dumps(first)}, {json.dumps(second)}),\n" for first, second in pairs
    )
    create_summary_df(spark, [(f"[\n{lines}]",)], "value string").coalesce(
        1
    ).write.text(path)


def read_tag_pairs(spark: SparkSession, path: str) -> tuple[TagPair, ...]:
    """Read the distinct tag pairs from a file like ``[('MD', 'VB'), (',', 'PRP')]``.

    Each pair becomes a feature column.
    """
    require_path(spark, path)
    tags_df = select(
        spark.read.text(path, wholetext=True),
        tag=f"explode({_extract_quoted_strings('value')})",
    )
    tags = [row.tag for row in tags_df.take(2 * MAX_TAG_PAIRS + 1)]
    if len(tags) % 2:
        raise ValueError(
            f"{path} must hold at most {MAX_TAG_PAIRS} complete pairs of tags"
        )
    return tuple(dict.fromkeys(zip(tags[::2], tags[1::2], strict=True)))
