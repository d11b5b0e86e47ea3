"""Command-line interface: ``python -m chalkline <command> SOURCE OUTPUT [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook.book import SCORE_KEY, STUDENT_KEY
from chalkline.gradebook.policy import Policy, PolicyError
from chalkline.gradebook.syllabus import Syllabus, SyllabusError
from chalkline.jobs import (
    corrections,
    handouts,
    ingest,
    live,
    markets,
    models,
    reports,
    school,
    workbooks,
)
from chalkline.plans import all_queries
from chalkline.session import build_session
from chalkline.sources.exports import write_csv
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import SchemaError


def run_query(
    spark: SparkSession, source: str, output: str, name: str, csv: bool = False
) -> None:
    """Run a predefined query and write its result to a new folder."""
    _write_files(all_queries()[name](spark, source), output, csv)


def export_table(
    spark: SparkSession, source: str, output: str, csv: bool = False
) -> None:
    """Export the current snapshot of a stored table to a new folder as Parquet or CSV."""
    _write_files(StoredTable.open(spark, source).read(), output, csv)


def _write_files(df: DataFrame, folder: str, csv: bool) -> None:
    if csv:
        write_csv(df, folder)
    else:
        df.write.parquet(folder)


def _with_table_write(
    job: Callable[..., DataFrame], table_name: str, key_cols: Sequence[str]
) -> Callable[..., None]:
    """Wrap a job so that the DataFrame it returns is written as an additional output table."""

    @wraps(job)
    def wrapper(
        spark: SparkSession, source: str, output: str, **options: object
    ) -> None:
        StoredTable(spark, f"{output}/{table_name}", key_cols).replace(
            job(spark, source, output, **options)
        )

    return wrapper


COMMANDS: dict[str, Callable[..., object]] = {
    "query": run_query,
    "export-table": export_table,
    "import-workbooks": workbooks.import_workbooks,
    "refresh-workbooks": workbooks.refresh_workbooks,
    "grade-workbooks": workbooks.grade_workbooks,
    "export-workbooks": workbooks.export_workbooks,
    "term1": reports.publish_term1,
    "term2": reports.publish_term2,
    "year": reports.publish_year,
    "all-sections": school.publish_all_sections,
    "export-reports": handouts.export_section_reports,
    "revision-credit": reports.publish_revision_credit,
    "export-assessments": ingest.export_assessments,
    "export-homework": ingest.export_homework,
    "load-assessments": ingest.load_assessments,
    "score-facts": ingest.publish_score_facts,
    "validate": ingest.publish_sheet_issues,
    "parse-labels": _with_table_write(
        ingest.parse_edit_labels, "edit_labels", ["edit_id"]
    ),
    "merge-assessment-edits": corrections.merge_assessment_edits,
    "merge-classwork-edits": corrections.merge_classwork_edits,
    "merge-homework-edits": corrections.merge_homework_edits,
    "regrade": corrections.regrade_edited_students,
    "score-history": corrections.keep_score_history,
    "clear-markets": markets.publish_clearing_report,
    "settle-markets": markets.publish_ledger,
    "sum-curves": _with_table_write(
        markets.sum_market_curves, "market_curves", ["market_id", "side"]
    ),
    "forecast-exams": _with_table_write(
        models.forecast_exams, "exam_forecasts", STUDENT_KEY
    ),
    "forecast-risk": _with_table_write(models.forecast_risk, "risks", STUDENT_KEY),
    "impute-scores": _with_table_write(
        models.impute_scores, "imputed_scores", SCORE_KEY
    ),
    "profile-students": _with_table_write(
        models.profile_students, "student_profiles", STUDENT_KEY
    ),
    "label-headlines": _with_table_write(
        models.label_headlines, "labelled_events", ["shock_id"]
    ),
    "live-cells": live.current_cells,
    "live-quiz-standings": live.quiz_standings,
    "live-edit-activity": live.edit_activity,
    "live-marking-sessions": live.marking_sessions,
    "live-equilibria": live.equilibria,
    "live-outlooks": live.outlooks,
    "live-monthly-figures": live.monthly_figures,
    "live-first-reports": live.first_reports,
}


def _load_policy_file(path: str) -> Policy:
    try:
        return Policy.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, json.JSONDecodeError, PolicyError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_syllabus_file(path: str) -> Syllabus:
    try:
        return Syllabus.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, SyllabusError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is no positive whole number")
    return int(text)


# Each command exposes only the options that appear in its function's signature.
_OPTIONS = {
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "see 'list'",
    },
    "csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
    "compressed": {"action": "store_true", "help": "gzip the CSV files"},
    "policy": {
        "type": _load_policy_file,
        "metavar": "JSON_FILE",
        "help": "the grading policy",
    },
    "syllabus": {
        "type": _load_syllabus_file,
        "metavar": "JSON_FILE",
        "help": "the course's syllabus",
    },
    "syllabi": {
        "type": _load_syllabus_file,
        "nargs": "+",
        "metavar": "FILE",
        "help": "syllabus files",
    },
    "lists_from": {
        "metavar": "FOLDER",
        "help": "the data folder with the catalog and exceptions",
    },
    "chapters": {
        "type": int,
        "nargs": "+",
        "help": "stop on a homework tab without these",
    },
    "classwork_title": {"metavar": "TITLE", "help": "the title of the classwork tab"},
    "homework_title": {"metavar": "TITLE", "help": "the title of the homework tab"},
    "section": {"type": int, "help": "just this section"},
    "report": {"choices": school.OVERALL_COLUMN, "help": "just this report"},
    "strict_names": {
        "action": "store_true",
        "help": "stop on a name without exactly two parts",
    },
    "term1_from": {
        "metavar": "FOLDER",
        "help": "reuse the first-term report stored there",
    },
    "model_from": {
        "metavar": "FOLDER",
        "help": "use the model stored there instead of training",
    },
    "regrade": {
        "type": int,
        "nargs": "+",
        "metavar": "SECTION",
        "help": "regrade just these",
    },
    "sections_per_wave": {
        "type": _count,
        "help": "how many sections to finish at a time",
    },
    "exported": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the exported CSV tabs",
    },
    "n_batches": {"type": _count, "help": "in how many batches to merge the feed"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running; look for files every, say, '1 minute'",
    },
}

_INPUT_ERRORS = (
    FileNotFoundError,
    SchemaError,
    PolicyError,
    SyllabusError,
    reports.IrregularNameError,
    school.NotPublishedError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "chalkline", description="Gradebook and market analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("source", help="the folder to read from")
        subparser.add_argument("output", help="the folder to write to")
        for parameter in inspect.signature(job).parameters:
            if parameter in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and log each table it writes. Exit with an error message on invalid input."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    try:
        COMMANDS[command](build_session(), **args)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"chalkline {command}: {error}") from error


def _docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0]
