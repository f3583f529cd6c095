"""Loading, binding and running templates.

A template names its ``roles``, optional ``parameters`` with defaults (null if the binding must give one) and
its ``checks``. A check is either a SQL condition over roles and parameters (``holds``, optionally narrowed
by ``where``; see ``Condition``) or a ``unique`` list of roles. A template may also declare a ``lookup``: a
second table with one row per ``key`` role, whose own roles and the flag ``found`` the conditions can use.

Conditions are executed as written, so a template is code: take it from people, never from a model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources

import yaml
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewash.frames import get_fields
from tablewash.functions.sql import (
    Sql,
    count_true,
    count_where,
    literal,
    concat_matching_names,
    quote,
)
from tablewash.functions.values import none_missing, nan_to_null
from tablewash.operators.checks import Condition
from tablewash.operators.reshape import summarize
from tablewash.operators.skew import (
    SizedTable,
    flag_duplicates,
    lookup_join,
    lookup_with_duplicate_flags,
    measure_size,
)
from tablewash.operators.validation import merge_partial_counts, count_duplicates

BUILT_IN_TEMPLATES = ("ecommerce", "financial", "geographic", "healthcare")

_LOOKUP_MATCH_FLAG = "_found IS NOT NULL AS found"


@dataclass(frozen=True)
class Template:
    """A parsed template. ``lookup_roles`` starts with the key, and is empty without a lookup."""

    name: str
    roles: Sequence[str]
    parameters: Mapping[str, object]
    conditions: Sequence[Condition]
    unique_keys: Mapping[str, Sequence[str]]
    lookup_roles: Sequence[str]


@dataclass(frozen=True)
class Binding:
    """Which column plays each role, in the table and in the lookup, and the values of parameters."""

    roles: Mapping[str, str]
    parameters: Mapping[str, object] = field(default_factory=dict)
    lookup_roles: Mapping[str, str] = field(default_factory=dict)


def parse_template(text: str) -> Template:
    """Read a template from YAML."""
    document = yaml.safe_load(text)
    if not isinstance(document, dict) or not all(
        document.get(key) for key in ("name", "roles", "checks")
    ):
        raise ValueError("a template needs a name, roles and checks")
    conditions, unique_keys = [], {}
    for check in document["checks"]:
        if set(check) == {"name", "unique"} and set(check["unique"]) <= set(
            document["roles"]
        ):
            unique_keys[check["name"]] = check["unique"]
        elif set(check) - {"where"} == {"name", "holds"}:
            conditions.append(Condition(**check))
        else:
            raise ValueError(
                f"a check needs a name and either holds or a unique list of roles: {check}"
            )
    if len({check["name"] for check in document["checks"]}) < len(document["checks"]):
        raise ValueError(
            f"the checks of template {document['name']!r} need distinct names"
        )
    lookup = document.get("lookup")
    lookup_roles = [lookup["key"], *lookup.get("roles", [])] if lookup else []
    return Template(
        document["name"],
        document["roles"],
        document.get("parameters", {}),
        conditions,
        unique_keys,
        lookup_roles,
    )


def parse_binding(text: str) -> Binding:
    """Read YAML with the fields of a ``Binding``."""
    return _binding_from_document(yaml.safe_load(text))


def parse_bindings(text: str) -> dict[str, Binding]:
    """Read YAML that maps each table's name to the fields of its ``Binding``."""
    return {
        table_name: _binding_from_document(document)
        for table_name, document in yaml.safe_load(text).items()
    }


def load_built_in_template(name: str) -> Template:
    """Return one of the ``BUILT_IN`` templates."""
    if name not in BUILT_IN_TEMPLATES:
        raise ValueError(f"unknown template {name!r}; choose from {BUILT_IN_TEMPLATES}")
    return parse_template(
        resources.files(__package__)
        .joinpath(f"{name}.yaml")
        .read_text(encoding="utf-8")
    )


def run_template(
    template: Template,
    binding: Binding,
    table: DataFrame,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return ``check_name``, ``n_rows``, ``n_applicable`` and ``n_violations`` for each check.

    A binding that misses a role or parameter, or names an unknown one or an unknown column, is refused
    before anything runs.
    """
    constants = _select_parameters(template, binding)
    rows = table.selectExpr(
        *_select_role_columns(table, template.roles, binding.roles), *constants
    )
    figures = {
        each.name: _build_count_aggregates(each.applies, count_where(each.fails))
        for each in template.conditions
    }
    for name, key in template.unique_keys.items():
        figures[name] = _build_count_aggregates(
            none_missing(get_fields(rows, key)), "0L"
        )
    repeats = (
        [count_duplicates(rows, template.unique_keys, "check_name")]
        if template.unique_keys
        else []
    )
    enriched = _join_lookup(template, binding, rows, lookup)
    return merge_partial_counts(
        [summarize(enriched, figures, "check_name"), *repeats], "check_name"
    )


def with_failed_checks(
    template: Template,
    binding: Binding,
    table: DataFrame,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return every row unchanged, with its ``failed_checks`` (comma-joined in code point order) and ``n_failed``."""
    constants = _select_parameters(template, binding)
    bound = _resolve_role_fields(table, template.roles, binding.roles)
    # Rows are joined as bare cells, under names that no role has, so that no value is shuffled again as its role.
    cells = table.toDF(*(f"_cell{number}" for number in range(len(table.columns))))
    cell_of = {
        role: cells.columns[table.columns.index(column.name)]
        for role, column in bound.items()
    }
    flags = {
        name: f"_repeated{number}" for number, name in enumerate(template.unique_keys)
    }
    keys = {
        flags[name]: sorted({cell_of[role] for role in key})
        for name, key in template.unique_keys.items()
    }
    rows = cells.selectExpr("*", *constants)
    if template.lookup_roles:
        key, *others = template.lookup_roles
        on = cell_of.get(key, key)
        entries = _prepare_lookup(template, binding, lookup).renamed(
            on, *others, "_found"
        )
        rows = lookup_with_duplicate_flags(rows, entries, [on], keys).selectExpr(
            "*", _LOOKUP_MATCH_FLAG
        )
    else:
        rows = flag_duplicates(rows, keys)
    tested = rows.selectExpr("*", *_select_role_columns(cells, template.roles, cell_of))
    failures = {each.name: each.fails for each in template.conditions} | flags
    whole = [
        f"{cell} AS {quote(name)}"
        for cell, name in zip(cells.columns, table.columns, strict=True)
    ]
    listed = concat_matching_names(dict(sorted(failures.items())))
    return tested.selectExpr(
        *whole,
        f"{listed} AS failed_checks",
        f"{count_true(failures.values())} AS n_failed",
    )


def _select_parameters(template: Template, binding: Binding) -> list[Sql]:
    """Select the parameters as columns."""
    given = {
        name: value
        for name, value in {**template.parameters, **binding.parameters}.items()
        if value is not None
    }
    _require_matching_names("parameters", template.parameters, given)
    return [f"{literal(value)} AS {quote(name)}" for name, value in given.items()]


def _prepare_lookup(
    template: Template, binding: Binding, lookup: DataFrame | None
) -> SizedTable:
    """Measure the lookup table under the names of its roles."""
    if lookup is None:
        raise ValueError(f"template {template.name!r} needs a lookup table")
    return measure_size(
        lookup.selectExpr(
            *_select_role_columns(lookup, template.lookup_roles, binding.lookup_roles),
            "true AS _found",
        )
    )


def _join_lookup(
    template: Template, binding: Binding, rows: DataFrame, lookup: DataFrame | None
) -> DataFrame:
    if not template.lookup_roles:
        return rows
    return lookup_join(
        rows, _prepare_lookup(template, binding, lookup), template.lookup_roles[:1]
    ).selectExpr("*", _LOOKUP_MATCH_FLAG)


def _binding_from_document(document: object) -> Binding:
    try:
        return Binding(**document)
    except TypeError:
        raise ValueError(
            f"a binding has roles and optionally parameters and lookup_roles, not {document}"
        ) from None


def _build_count_aggregates(applies: Sql, n_violations: Sql) -> dict[str, Sql]:
    return {
        "n_rows": "count(*)",
        "n_applicable": count_where(applies),
        "n_violations": n_violations,
    }


def _select_role_columns(
    table: DataFrame, roles: Sequence[str], columns: Mapping[str, str]
) -> list[Sql]:
    """Select the bound columns under the names of their roles, with NaN as null."""
    return [
        f"{nan_to_null(column)} AS {quote(role)}"
        for role, column in _resolve_role_fields(table, roles, columns).items()
    ]


def _resolve_role_fields(
    table: DataFrame, roles: Sequence[str], columns: Mapping[str, str]
) -> dict[str, StructField]:
    """Map each role to the column that plays it."""
    _require_matching_names("roles", roles, columns)
    return dict(
        zip(roles, get_fields(table, [columns[role] for role in roles]), strict=True)
    )


def _require_matching_names(
    what: str,
    declared: Sequence[str] | Mapping[str, object],
    given: Mapping[str, object],
) -> None:
    if absent := [name for name in declared if name not in given]:
        raise ValueError(f"the binding misses the {what} {absent}")
    if unknown := [name for name in given if name not in declared]:
        raise ValueError(f"the binding names unknown {what} {unknown}")
