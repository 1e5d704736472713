"""Score essays, or run a ready-made query, on Spark."""

from __future__ import annotations

import argparse
import logging
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql.types import StructType

from inkgrade.operators.phrases import screen_phrases
from inkgrade.pipelines.scoring import score_with_saved_pipeline
from inkgrade.plans import catalog
from inkgrade.scoring import ScoringRun, read_latest_essays
from inkgrade.session import build_session
from inkgrade.settings import Settings
from inkgrade.sources import store
from inkgrade.sources.large_csv import UnclosedQuoteError
from inkgrade.sources.schemas import ESSAY, SCORE_COLUMNS, SUBMISSION
from inkgrade.sources.tables import (
    MissingInputError,
    ingest_csv,
    ingest_with_quarantine,
    read_validated,
    require_path,
)
from inkgrade.study import run_study_on_file

log = logging.getLogger("inkgrade")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="inkgrade", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show what each ready-made query does")
    score = subparsers.add_parser(
        "score",
        help="run the stages of a scoring job",
        epilog="Any further name=value overrides a setting, such as stages.load=true.",
    )
    score.add_argument(
        "--config", type=Path, help="TOML file of settings, read before overrides"
    )
    query = subparsers.add_parser(
        "query", help="run a ready-made query and store its result"
    )
    query.add_argument("name", choices=catalog.QUERIES, metavar="name")
    study = subparsers.add_parser(
        "study", help="compare selection methods on your own features"
    )
    study.add_argument(
        "table", help="Parquet table or .csv with text_id, scores and features"
    )
    study.add_argument(
        "--features", nargs="+", required=True, help="the columns to choose among"
    )
    ingest = subparsers.add_parser(
        "ingest", help="read large CSV files into one Parquet table"
    )
    ingest.add_argument(
        "files", nargs="+", help="files with a header; fields may span lines"
    )
    ingest.add_argument(
        "--columns", help="like 'text_id string, mtld double'; else essays"
    )
    ingest.add_argument(
        "--quarantine", action="store_true", help="set malformed records aside"
    )
    apply = subparsers.add_parser(
        "apply", help="score raw essays with a saved pipeline"
    )
    apply.add_argument("pipeline", help="the folder that the pipeline was saved in")
    apply.add_argument(
        "essays", help="Parquet table or .csv with text_id and full_text"
    )
    screen = subparsers.add_parser("screen", help="count candidate phrases in essays")
    screen.add_argument("phrases", help="Parquet table or .csv with the column phrase")
    screen.add_argument(
        "essays", help="Parquet table or .csv with text_id and full_text"
    )
    outdated = subparsers.add_parser(
        "outdated", help="list stored folders that are safe to expire"
    )
    outdated.add_argument(
        "--keep", type=int, default=2, help="versions to keep of each output"
    )
    for subparser in (score, query):
        subparser.add_argument("data_dir", help="folder of the input tables")
    for subparser in (score, query, study, ingest, apply, screen, outdated):
        subparser.add_argument("work_dir", help="folder for everything that is stored")
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        subparser.add_argument(
            "--log-file", type=Path, help="also log here, with tracebacks"
        )
    return parser


def _configure_logging(log_file: Path | None) -> None:
    console = logging.StreamHandler()
    console.setLevel(logging.INFO)
    handlers = [console, *([logging.FileHandler(log_file)] if log_file else [])]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(logging.DEBUG)


def _settings(arguments: argparse.Namespace, overrides: Sequence[str]) -> Settings:
    file_config = (
        tomllib.loads(arguments.config.read_text()) if arguments.config else {}
    )
    return (
        Settings(arguments.data_dir, arguments.work_dir)
        .merged(file_config)
        .overridden(overrides)
    )


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    path = f"{arguments.work_dir}/results/{arguments.name}"
    result_df = catalog.run(
        arguments.name, spark, arguments.data_dir, arguments.work_dir
    )
    store.publish(result_df, path).show()
    log.info("wrote %s", store.get_latest_version_path(spark, path))


def _run_study(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    run_study_on_file(
        spark, arguments.table, arguments.features, arguments.work_dir
    ).comparison.show()


def _run_ingest(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    path = f"{arguments.work_dir}/records"
    required = ESSAY
    optional = SCORE_COLUMNS | SUBMISSION
    if arguments.columns:
        schema = StructType.fromDDL(arguments.columns)
        required = {field.name: field.dataType.simpleString() for field in schema}
        optional = {}
    if arguments.quarantine:
        path = f"{arguments.work_dir}/intake"
        tables = ingest_with_quarantine(
            spark, arguments.files, path, required, optional
        )
        tables["ledger"].orderBy("file_name", "problem").show(truncate=False)
        records_df = tables["records"]
    else:
        records_df = ingest_csv(spark, arguments.files, path, required, optional)
    log.info(
        "wrote %d records to %s",
        records_df.count(),
        store.get_latest_version_path(spark, path),
    )


def _run_apply(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    path = f"{arguments.work_dir}/predictions"
    log.info(
        "wrote %s",
        score_with_saved_pipeline(spark, arguments.pipeline, arguments.essays, path),
    )


def _run_screen(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    path = f"{arguments.work_dir}/phrase_counts"
    candidates_df = read_validated(spark, arguments.phrases, {"phrase": "string"})
    counts_df = store.publish(
        screen_phrases(read_latest_essays(spark, arguments.essays), candidates_df), path
    )
    counts_df.orderBy(counts_df.occurrences.desc(), "phrase").show()
    log.info("wrote %s", store.get_latest_version_path(spark, path))


def _list_outdated(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    require_path(spark, arguments.work_dir)
    for folder in store.outdated(spark, arguments.work_dir, arguments.keep):
        print(folder)


_COMMANDS = {
    "query": _run_query,
    "study": _run_study,
    "ingest": _run_ingest,
    "apply": _run_apply,
    "screen": _run_screen,
    "outdated": _list_outdated,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 on success or 1 on failure. Invalid arguments exit with status 2."""
    parser = _build_parser()
    arguments, overrides = parser.parse_known_args(argv)
    if overrides and arguments.command != "score":
        parser.error(f"unrecognised arguments: {' '.join(overrides)}")
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name}: {catalog.describe_query(name)}" for name in catalog.QUERIES
            )
        )
        return 0

    _configure_logging(arguments.log_file)
    if arguments.command in _COMMANDS:
        try:
            _COMMANDS[arguments.command](arguments)
        except (MissingInputError, UnclosedQuoteError) as error:
            log.error("%s", error)
            return 1
        return 0
    try:
        settings = _settings(arguments, overrides)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    log.info("running %s for the handler %s", settings.stages.flagged, settings.handler)
    return 0 if ScoringRun(build_session(arguments.master), settings).execute() else 1


if __name__ == "__main__":
    sys.exit(main())
