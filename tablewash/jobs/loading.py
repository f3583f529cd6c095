"""Jobs that read CSV or Parquet datasets and ingest CSV files into Parquet."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple
from urllib.parse import quote as escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.frames import stack, with_columns
from tablewash.functions.sql import literal
from tablewash.operators.fixes.formats import fix_types
from tablewash.operators.profiling.types import lossless_types
from tablewash.overlap import run_concurrently
from tablewash.sources import files
from tablewash.sources.csv import scan_csv
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.parquet import export_parquet, is_parquet, scan_parquet
from tablewash.workspace import new_folder

_log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """Valid and quarantined records, read back from storage. Together they cover every input record."""

    good: DataFrame
    quarantined: DataFrame


class Delivery(NamedTuple):
    """A CSV file or directory from one source, with that source's CSV format."""

    path: str
    form: CsvFormat


def read_dataset(
    spark: SparkSession,
    path: str,
    form: CsvFormat = CsvFormat(),
    quarantine: str | None = None,
) -> DataFrame:
    """Read a Parquet or CSV dataset as a typed DataFrame, detecting the format from the file contents.

    CSV values are never altered. If ``form`` has no schema, a column stays a string unless every value casts
    losslessly. Records that are malformed or do not match the declared types are excluded and written unchanged
    to ``quarantine``, which defaults to a directory in the shared workspace. Its ``_report.json`` lists the
    record counts and the columns left as strings.
    """
    if is_parquet(spark, path):
        return scan_parquet(spark, path)
    records = scan_csv(spark, path, form).write(new_folder(spark, "csv"))
    table, kept_as_text = records.good(), {}
    if form.schema is None:
        inferred_types, kept_as_text = lossless_types(table)
        table = fix_types(table, inferred_types)

    quarantine = quarantine or new_folder(spark, "quarantine")
    report = {"input": path, **records.account(), "kept_as_text": kept_as_text}
    export_parquet(records.rejects(), quarantine)
    files.write_json(spark, f"{quarantine}/_report.json", report)
    if report["n_quarantined"]:
        _log.warning(
            "%d of %d records did not load; see %s",
            report["n_quarantined"],
            report["n_records"],
            quarantine,
        )
    for name, parse_stats in kept_as_text.items():
        _log.warning(
            "column %s stays text: %d values are no plain %s",
            name,
            parse_stats["n_unparsed"],
            parse_stats["mostly"],
        )
    return table


def ingest_csv(
    spark: SparkSession,
    path: str,
    form: CsvFormat,
    output: str,
    origin: Sequence[str] = (),
) -> IngestResult:
    """Ingest CSV files with their declared schema, parsing each record once without dropping or altering any.

    Writes ``records/``, with valid and quarantined records in separate directories, followed by ``report.json``.
    ``origin`` lists the lineage columns to keep on valid records: ``file``, or partition columns from
    ``name=value`` directories.
    """
    files.require_empty_folder(spark, output)
    records = scan_csv(spark, path, form).write(f"{output}/records", origin)
    report = {"input": path, **records.account()}
    files.write_json(spark, f"{output}/report.json", report)
    _log.info(
        "loaded %(n_good)d records of %(input)s and quarantined %(n_quarantined)d",
        report,
    )
    return IngestResult(records.good(), records.rejects())


def ingest_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, Delivery],
    schema: StructType,
    output: str,
) -> IngestResult:
    """Ingest and union named deliveries in any CSV dialect, appending a ``delivery`` column.

    Each delivery's records and report are written to ``<output>/<name>``; see ``ingest_csv``.
    """
    files.require_empty_folder(spark, output)
    ingest_tasks = (
        partial(
            ingest_csv,
            spark,
            path,
            replace(form, schema=schema),
            f"{output}/{escape(name, safe='')}",
        )
        for name, (path, form) in deliveries.items()
    )
    tagged_results = [
        [with_columns(df, {"delivery": literal(name)}) for df in result]
        for name, result in zip(
            deliveries, run_concurrently(spark, *ingest_tasks), strict=True
        )
    ]
    return IngestResult(*map(stack, zip(*tagged_results, strict=True)))
