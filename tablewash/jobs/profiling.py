"""Jobs that profile a dataset and write one JSON file per column."""

from __future__ import annotations

import logging
from urllib.parse import quote as escape

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import collect_small, materialize_locally
from tablewash.jobs.loading import read_dataset
from tablewash.operators.profiling.summary import profile
from tablewash.operators.profiling.types import infer_types
from tablewash.sources import files
from tablewash.sources.csv import scan_csv
from tablewash.sources.csv_text import CsvFormat
from tablewash.workspace import new_folder

_log = logging.getLogger(__name__)


def profile_dataset(
    spark: SparkSession, path: str, output: str, form: CsvFormat = CsvFormat()
) -> DataFrame:
    """Profile a CSV or Parquet dataset, write ``<column>.json`` for each column and return the profile.

    For CSV input, ``unreadable/`` holds the rejected records, plus counts of rejected records and unparsed cells.
    """
    files.require_empty_folder(spark, output)
    return write_profile(
        read_dataset(spark, path, form, quarantine=f"{output}/unreadable"), output
    )


def write_profile(table: DataFrame, output: str) -> DataFrame:
    """Profile a table, write ``<column>.json`` for each column and return the profile."""
    profile_df = materialize_locally(profile(table))
    for name, summary in collect_small(profile_df.select("column_name", "summary")):
        files.write_text(
            table.sparkSession, _column_profile_path(output, name), summary + "\n"
        )
    return profile_df


def profile_csv(
    spark: SparkSession, path: str, output: str, form: CsvFormat = CsvFormat()
) -> DataFrame:
    """Infer column types for CSV files with no declared schema and return the results.

    Writes ``columns/<column>.json``, and ``report.json`` with the number of malformed records.
    """
    files.require_empty_folder(spark, output)
    records = scan_csv(spark, path, form).write(new_folder(spark, "csv"))
    inferred_types_df = materialize_locally(infer_types(records.good()))
    for row in collect_small(inferred_types_df):
        files.write_json(
            spark,
            _column_profile_path(f"{output}/columns", row.column_name),
            row.asDict(),
        )
    report = {
        "input": path,
        "n_well_formed": records.n_good,
        "n_malformed": records.n_malformed,
    }
    files.write_json(spark, f"{output}/report.json", report)
    _log.info(
        "%(input)s has %(n_well_formed)d well-formed and %(n_malformed)d malformed records",
        report,
    )
    return inferred_types_df


def _column_profile_path(folder: str, column: str) -> str:
    return f"{folder}/{escape(column, safe='')}.json"
