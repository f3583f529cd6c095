"""Queries that apply validation templates to tables from different domains."""

from __future__ import annotations

from functools import partial
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import stack
from tablewash.jobs.templates import split_with_template
from tablewash.overlap import run_concurrently
from tablewash.queries.tables import union_table_reports, load_table
from tablewash.templates.compliance import count_personal_identifiers
from tablewash.templates.engine import (
    Binding,
    load_built_in_template,
    parse_bindings,
    parse_template,
    run_template,
)
from tablewash.workspace import new_folder


class _TemplateTarget(NamedTuple):
    """The target table, record ID column, binding and optional lookup table for a built-in template."""

    table: str
    record_id: str
    binding: Binding
    lookup: str | None = None


_ADMISSION_ROLES = {
    "admission": "admission_id",
    "born": "birth_date",
    "admitted": "admit_date",
    "discharged": "discharge_date",
    "pulse": "heart_rate",
    "temperature": "temperature_c",
    "diagnosis": "diagnosis_code",
}
_LEDGER_ROLES = {"entry": "entry_id", "net": "net", "tax": "tax", "gross": "gross"}
_PICKUP_BINDING = Binding(
    roles={"latitude": "pickup_lat", "longitude": "pickup_lon", "zone": "zone_id"},
    lookup_roles={
        "zone": "zone_id",
        "south": "min_lat",
        "north": "max_lat",
        "west": "min_lon",
        "east": "max_lon",
    },
)
_ORDER_LINE_BINDING = Binding(
    roles={
        "order_id": "l_orderkey",
        "line_number": "l_linenumber",
        "quantity": "l_quantity",
        "discount": "l_discount",
        "shipped": "l_shipdate",
    },
    lookup_roles={"order_id": "o_orderkey", "ordered": "o_orderdate"},
)
_TEMPLATE_TARGETS = {
    "financial": _TemplateTarget("ledger_entries", "entry_id", Binding(_LEDGER_ROLES)),
    "healthcare": _TemplateTarget(
        "admissions", "admission_id", Binding(_ADMISSION_ROLES)
    ),
    "geographic": _TemplateTarget("trips", "row_id", _PICKUP_BINDING, "zones"),
    "ecommerce": _TemplateTarget(
        "lineitem", "l_orderkey", _ORDER_LINE_BINDING, "orders"
    ),
}


def template_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ledger entries for non-negative amounts, whole cents, consistent totals and uniqueness."""
    return _counts(spark, data_dir, "financial")


def template_healthcare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate hospital admissions for date order, plausible vital signs, diagnosis code format and uniqueness."""
    return _counts(spark, data_dir, "healthcare")


def template_geographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pickup points for coordinate ranges, complete coordinate pairs, known zones and zone boundaries."""
    return _counts(spark, data_dir, "geographic")


def template_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines against their orders: quantities, discounts, shipping dates and uniqueness."""
    return _counts(spark, data_dir, "ecommerce")


def template_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by the four built-in templates, each with its failed checks."""

    def quarantine_rows(name: str) -> DataFrame:
        target, (df, lookup_df) = _TEMPLATE_TARGETS[name], _load_template_tables(
            spark, data_dir, name
        )
        quarantined_df = split_with_template(
            df,
            load_built_in_template(name),
            target.binding,
            new_folder(spark, name),
            lookup_df,
        )
        key_exprs = (
            f"{target.record_id} AS record_id",
            f"int({target.binding.roles.get('line_number', 'NULL')}) AS line_number",
        )
        return quarantined_df.selectExpr(
            f"'{name}' AS template", *key_exprs, "failed_checks", "n_failed"
        )

    return stack(
        run_concurrently(
            spark, *(partial(quarantine_rows, name) for name in _TEMPLATE_TARGETS)
        )
    )


def template_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses and phone numbers in free-text trip columns without exposing their values."""
    return count_personal_identifiers(
        load_table(spark, data_dir, "trips"), ["note", "zone_name"]
    )


def template_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom YAML template on trips, ledger entries and order lines, using a separate YAML bindings file."""
    package_dir = resources.files(__package__)
    template = parse_template(
        package_dir.joinpath("priced_events.yaml").read_text(encoding="utf-8")
    )
    bindings = parse_bindings(
        package_dir.joinpath("priced_events_bindings.yaml").read_text(encoding="utf-8")
    )
    return union_table_reports(
        {
            name: run_template(
                template, bindings[name], load_table(spark, data_dir, name)
            )
            for name in bindings
        }
    )


def _counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_template(
        load_built_in_template(name),
        _TEMPLATE_TARGETS[name].binding,
        *_load_template_tables(spark, data_dir, name),
    )


def _load_template_tables(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame | None]:
    target = _TEMPLATE_TARGETS[name]
    return load_table(spark, data_dir, target.table), (
        load_table(spark, data_dir, target.lookup) if target.lookup else None
    )
