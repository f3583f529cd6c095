"""Command-line interface to the jobs, for schedulers and ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.frames import create_local_dataframe, with_columns
from tablewash.jobs import (
    cleaning,
    csv_workflow,
    loading,
    masking,
    profiling,
    repairs,
    rules,
    templates,
)
from tablewash.operators.audit import STEP_COUNTS_SCHEMA
from tablewash.session import build_session
from tablewash.sources import files
from tablewash.sources.csv import scan_csv
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.parquet import is_parquet, scan_parquet
from tablewash.sources.rule_store import load_rules
from tablewash.templates.engine import BUILT_IN_TEMPLATES, parse_binding

_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its report and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewash").setLevel(logging.INFO)
    try:
        report_df = args.run(build_session(args.local_cores), args)
    except (ValueError, FileExistsError, FileNotFoundError, ParseException) as error:
        print(f"tablewash: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _profile(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Summarize each column of a CSV or Parquet dataset."""
    return profiling.profile_dataset(
        spark, given.input, given.output, _form(given)
    ).drop("summary")


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Convert CSV files to Parquet under a schema, quarantining bad records."""
    loading.ingest_csv(spark, given.input, _form(given), given.output)


def _discover(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Propose rules for a dataset."""
    proposals_df = rules.discover_dataset(
        spark,
        given.input,
        given.output,
        form=_form(given),
        replies_path=given.replies,
        measures=given.measures,
        texts=given.texts or (),
        history=given.history and tuple(given.history),
        row_key=given.row_key,
    )
    return proposals_df.select("rule_id", "sources", "n_applicable", "n_violations")


def _propose(spark: SparkSession, given: argparse.Namespace) -> None:
    """Propose rules with a repair each."""
    print(
        f"rule file: {repairs.discover_repairs(spark, given.input, given.output, given.measures, _form(given))}"
    )


def _decide(spark: SparkSession, given: argparse.Namespace) -> None:
    """Apply a decision log to a rule file or a Parquet rule table, and save the accepted rules."""
    if is_parquet(spark, given.input):
        rules.record_decisions(
            scan_parquet(spark, given.input),
            _read_decisions(spark, given),
            given.output,
        )
    else:
        repairs.review_rule_file(
            given.input, _read_decisions(spark, given), given.output
        )
    print(f"rule file: {given.output}/accepted_rules.yaml")


def _validate(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Count each rule's violations, changing nothing."""
    df = _open(spark, given)
    return rules.write_validation(
        df, load_rules(spark, given.rules), given.output, given.row_key
    )


def _template(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Check a dataset with a ready-made or custom template."""
    template = templates.resolve_template(spark, given.template)
    binding = parse_binding(files.read_text(spark, given.binding))
    lookup_df = loading.read_dataset(spark, given.lookup) if given.lookup else None
    job = (
        templates.split_with_template if given.split else templates.check_with_template
    )
    return job(_open(spark, given), template, binding, given.output, lookup_df)


def _mask(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export a dataset with the mail addresses and phone numbers in its free text masked."""
    masking.mask_and_export(_open(spark, given), given.texts, given.output)


def _quarantine(spark: SparkSession, given: argparse.Namespace) -> None:
    """Split a dataset into rows that pass the accepted rules and rows that do not."""
    rules.quarantine_dataset(
        spark, given.input, load_rules(spark, given.rules), given.output, _form(given)
    )


def _preview(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Show the first rows that the accepted rules would affect, writing nothing."""
    stored = load_rules(spark, given.rules)
    rule_set = [
        (
            replace(rule, status="accepted")
            if rule.rule_id in (given.trying or ())
            else rule
        )
        for rule in stored
    ]
    return cleaning.preview_dataset(
        spark, given.input, rule_set, given.row_key, _form(given)
    )


def _clean(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Apply the accepted rules; with a row key the run can be rolled back."""
    run = cleaning.clean_dataset(
        spark, given.input, given.rules, given.output, given.row_key, _form(given)
    )
    print(f"run folder: {run.folder}")
    return create_local_dataframe(spark, run.counts.steps, STEP_COUNTS_SCHEMA)


def _clean_csv(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load, profile, clean and compare a folder of CSV files in one go."""
    return csv_workflow.clean_csv_folder(
        spark,
        given.input,
        _form(given),
        load_rules(spark, given.rules),
        _read_decisions(spark, given),
        given.output,
    )


def _rollback(spark: SparkSession, given: argparse.Namespace) -> None:
    """Undo the run in the input folder, or only some of its rules."""
    if given.only:
        cleaning.roll_back_rules(spark, given.input, given.only, given.output)
    else:
        cleaning.roll_back(spark, given.input, given.output)


def _read_decisions(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Read the decision log. For CSV, cast only IDs and timestamps, and fail on malformed lines to avoid data loss."""
    if is_parquet(spark, given.decisions):
        return scan_parquet(spark, given.decisions)
    csv_scan = scan_csv(spark, given.decisions)
    if n_malformed := csv_scan.rejects().count():
        raise ValueError(f"{given.decisions} has {n_malformed} malformed lines")
    casts = {
        "decision_id": "bigint(decision_id)",
        "decided_at": "CAST(decided_at AS TIMESTAMP_NTZ)",
    }
    return with_columns(csv_scan.as_text(), casts)


def _form(given: argparse.Namespace) -> CsvFormat:
    schema = StructType.fromDDL(given.schema) if given.schema else None
    return CsvFormat(
        schema,
        given.delimiter,
        given.encoding,
        given.multi_line,
        not given.no_header,
        given.exported,
    )


def _open(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return loading.read_dataset(spark, given.input, _form(given))


_OPTIONS = {
    "--rules": {"help": "YAML or JSON rule file"},
    "--row-key": {"help": "column that identifies a row"},
    "--schema": {
        "help": "columns and types of CSV input, such as 'id bigint, fare decimal(12,2)'"
    },
    "--delimiter": {"help": "character between CSV fields", "default": ","},
    "--encoding": {
        "help": "encoding of the CSV files, such as utf-16 or latin-1",
        "default": "utf-8",
    },
    "--multi-line": {
        "help": "let quoted CSV fields hold line breaks",
        "action": "store_true",
    },
    "--no-header": {"help": "take CSV columns by position", "action": "store_true"},
    "--exported": {
        "help": "read quoted empty text, exponents, NaN and fractions of seconds",
        "action": "store_true",
    },
    "--decisions": {"help": "Parquet or CSV log of accept, edit and reject decisions"},
    "--replies": {"help": "Parquet table of recorded model replies"},
    "--measures": {
        "help": "numeric columns that get range rules (default: all)",
        "nargs": "+",
    },
    "--texts": {"help": "text columns to work on", "nargs": "+"},
    "--history": {
        "help": "columns along which measures might only rise",
        "nargs": 2,
        "metavar": ("GROUP", "TIME"),
    },
    "--template": {"help": f"YAML file, or one of {', '.join(BUILT_IN_TEMPLATES)}"},
    "--binding": {"help": "YAML file that gives each role its column"},
    "--lookup": {"help": "the template's second table, such as zones or orders"},
    "--split": {
        "help": "write passing and failing rows instead of counts",
        "action": "store_true",
    },
    "--trying": {"help": "ids of rules to show as if they were accepted", "nargs": "+"},
    "--only": {"help": "ids of the rules to withdraw", "nargs": "+"},
}
_CSV_OPTIONS = (
    "--schema",
    "--delimiter",
    "--encoding",
    "--multi-line",
    "--no-header",
    "--exported",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewash", description="Profile and clean large tables on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many threads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        run: Command,
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("input", help="file or folder to read")
        if run is not _preview:
            subparser.add_argument("output", help="new folder to write")
        for option in dict.fromkeys(
            [
                *required,
                *optional,
                *(() if run in (_decide, _rollback) else _CSV_OPTIONS),
            ]
        ):
            subparser.add_argument(
                option, required=option in required, **_OPTIONS[option]
            )

    add_command("profile", _profile)
    add_command("ingest", _ingest, ["--schema"])
    add_command(
        "discover",
        _discover,
        optional=["--replies", "--measures", "--texts", "--history", "--row-key"],
    )
    add_command("propose", _propose, optional=["--measures"])
    add_command("decide", _decide, ["--decisions"])
    add_command("validate", _validate, ["--rules"], ["--row-key"])
    add_command(
        "template", _template, ["--template", "--binding"], ["--lookup", "--split"]
    )
    add_command("mask", _mask, ["--texts"])
    add_command("quarantine", _quarantine, ["--rules"])
    add_command("preview", _preview, ["--rules", "--row-key"], ["--trying"])
    add_command("clean", _clean, ["--rules"], ["--row-key"])
    add_command("clean-csv", _clean_csv, ["--schema", "--rules", "--decisions"])
    add_command("rollback", _rollback, optional=["--only"])
    return parser
