"""Rule storage: read rules from a table, and load or save them as human-editable YAML or JSON files.

A rule file is a list of mappings with the fields of ``Rule``; unset fields are omitted::

    - rule_id: passengers
      kind: range
      column_names: [passenger_count]
      lo: 1
      hi: 6
      action: clip
      priority: 40
      status: accepted
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, fields
from decimal import Decimal

import yaml
from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import collect_small, select_columns
from tablewash.plans.rules import Rule, sort_by_run_order
from tablewash.sources import files

RULE_FIELDS = [field.name for field in fields(Rule)]
_REQUIRED_FIELDS = ("rule_id", "kind", "column_names")
_LIST_FIELDS = ("column_names", "allowed_values", "sources", "group_by", "order_by")
_INTEGER_FIELDS = ("priority", "decision_id")


class _TextLoader(yaml.SafeLoader):
    """Loads non-null scalars as strings. YAML would otherwise parse the fill value ``no`` as false and ``010`` as 8."""


for _tag in ("bool", "int", "float", "timestamp"):
    _TextLoader.add_constructor(
        f"tag:yaml.org,2002:{_tag}", yaml.SafeLoader.construct_yaml_str
    )


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Return the rules, in run order, from a DataFrame whose column names match the fields of ``Rule``."""
    rows = collect_small(
        select_columns(
            rules_df, [name for name in RULE_FIELDS if name in rules_df.columns]
        )
    )
    return _sort_and_require_unique_ids(Rule(**row.asDict()) for row in rows)


def save_rules(spark: SparkSession, rules: Iterable[Rule], path: str) -> None:
    """Write rules to a new file, in run order: JSON if the path ends in ``.json``, otherwise YAML."""
    documents = [_to_document(rule) for rule in sort_by_run_order(rules)]
    if path.endswith(".json"):
        files.write_json(spark, path, documents)
    else:
        files.write_text(
            spark,
            path,
            yaml.safe_dump(documents, sort_keys=False, default_flow_style=None),
        )


def load_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Load rules from a file, in run order. Unknown fields and duplicate IDs raise ``ValueError``."""
    text = files.read_text(spark, path)
    try:
        is_json = path.endswith(".json")
        documents = (
            json.loads(text, parse_int=str, parse_float=str)
            if is_json
            else yaml.load(text, _TextLoader)
        )
    except (json.JSONDecodeError, yaml.YAMLError) as error:
        raise ValueError(f"{path} is not valid: {error}") from None
    if not isinstance(documents, list) or not all(
        isinstance(document, dict) for document in documents
    ):
        raise ValueError(f"{path} must hold a list of rules")
    return _sort_and_require_unique_ids(map(_from_document, documents))


def _to_document(rule: Rule) -> dict[str, object]:
    empty_defaults = {
        field.name: field.default for field in fields(Rule) if field.default == ()
    }
    return {
        name: _serialize_value(value)
        for name, value in asdict(rule).items()
        if value not in (None, empty_defaults.get(name))
    }


def _serialize_value(value: object) -> object:
    """Convert a decimal to a number if that is lossless and to a string otherwise. Convert a tuple to a list."""
    if isinstance(value, Decimal):
        if not value.is_finite() or Decimal(repr(float(value))) != value:
            return str(value)
        return int(value) if value == int(value) else float(value)
    return list(value) if isinstance(value, tuple) else value


def _from_document(document: dict[str, object]) -> Rule:
    kwargs = {name: value for name, value in document.items() if value is not None}
    if unknown := [name for name in kwargs if name not in RULE_FIELDS]:
        raise ValueError(f"rule {kwargs.get('rule_id')!r} has unknown fields {unknown}")
    if missing := [name for name in _REQUIRED_FIELDS if name not in kwargs]:
        raise ValueError(f"rule {kwargs.get('rule_id')!r} lacks the fields {missing}")
    if non_scalar := [
        name
        for name, value in kwargs.items()
        if name not in _LIST_FIELDS and isinstance(value, list | dict)
    ]:
        raise ValueError(
            f"rule {kwargs['rule_id']!r} needs a single value in each of {non_scalar}"
        )
    if isinstance(kwargs.get("fill_value"), bool):
        kwargs["fill_value"] = json.dumps(kwargs["fill_value"])
    return Rule(
        **kwargs
        | {name: int(kwargs[name]) for name in _INTEGER_FIELDS if name in kwargs}
    )


def _sort_and_require_unique_ids(rules: Iterable[Rule]) -> list[Rule]:
    sorted_rules = sort_by_run_order(rules)
    if duplicate_ids := [
        rule_id
        for rule_id, n in Counter(rule.rule_id for rule in sorted_rules).items()
        if n > 1
    ]:
        raise ValueError(f"rule ids must be distinct, but {duplicate_ids} are repeated")
    return sorted_rules
