"""Parsing and validation of rules suggested by language models.

A reply is *readable* if the entire text is one strict JSON array of objects; malformed JSON is not repaired.
Each object is a suggestion with a ``kind``, ``columns`` and, for a range, numeric ``lo`` and ``hi``. It is *valid*
if it defines a flag rule compatible with the table's schema. Only those four keys are read, and only for lookups
or numeric parsing, so model output is never executed and a suggestion cannot specify an action.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.frames import (
    aggregate,
    create_local_dataframe,
    get_single_row,
    with_columns,
)
from tablewash.functions.sql import (
    Sql,
    all_of,
    pushdown_barrier,
    is_in,
    literal,
    struct,
)
from tablewash.functions.text import matches
from tablewash.operators.validation import measure_rules
from tablewash.plans.rules import Rule, make_rule
from tablewash.plans.usability import SIGNATURES, get_unusable_reason
from tablewash.workspace import checkpoint

# Rule kinds that require only columns and bounds.
_KINDS = (
    "not_null",
    "non_negative",
    "range",
    "column_order",
    "sum",
    "unique",
    "monotonic",
)
_NUMBER_PATTERN = "-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_PARSE_LOCK = Lock()

_PARSE_ERROR_MESSAGE = "the reply is not one JSON array of objects"


class Suggestions:
    """Suggestions from a DataFrame of ``reply_id``, ``model_name`` and ``response``, validated against a schema.

    Parsing and validation run in Spark, so invalid suggestions cannot overload the driver. ``rules`` holds
    the deduplicated valid suggestions, each with the models that proposed it as its sources.
    """

    def __init__(self, replies: DataFrame, schema: StructType) -> None:
        self._replies = replies
        with _allow_duplicate_keys(replies.sparkSession):
            self._claims = checkpoint(
                with_columns(_parse_replies(replies), {"fault": _fault(schema)})
            )
        valid_df = self._claims.where("position > 0 AND fault IS NULL")
        self._verdicts = []
        rules_by_id: dict[str, Rule] = {}
        for suggestion, models in aggregate(
            valid_df, ["claim"], "collect_set(model_name)"
        ).toLocalIterator():
            rule = make_rule(
                suggestion.kind, *suggestion.names, lo=suggestion.lo, hi=suggestion.hi
            )
            # Bounds that are equal as doubles can still be inverted as decimals.
            reason = get_unusable_reason(rule, schema)
            self._verdicts.append(
                (suggestion.asDict(), None if reason else rule.rule_id, reason)
            )
            if not reason:
                existing = rules_by_id.get(rule.rule_id, rule)
                rules_by_id[rule.rule_id] = replace(
                    existing, sources=sorted({*existing.sources, *models})
                )
        self.rules = [rules_by_id[rule_id] for rule_id in sorted(rules_by_id)]

    def count_models(self) -> int:
        """Count the distinct models queried, including those with no valid suggestions."""
        return get_single_row(self._replies.selectExpr("count(DISTINCT model_name)"))[0]

    def screened(self) -> DataFrame:
        """Return every suggestion as ``proposed`` or ``invalid``, and every ``unreadable`` reply at position 0.

        The columns are ``reply_id``, ``position``, ``model_name``, ``status``, ``rule_id`` and ``reason``.
        """
        schema = f"claim {self._claims.schema['claim'].dataType.simpleString()}, rule_id string, reason string"
        results_df = create_local_dataframe(
            self._claims.sparkSession, self._verdicts, schema
        )
        status = "CASE WHEN position = 0 THEN 'unreadable' WHEN rule_id IS NULL THEN 'invalid' ELSE 'proposed' END"
        return self._claims.join(results_df, "claim", "left").selectExpr(
            "reply_id",
            "position",
            "model_name",
            f"{status} AS status",
            "rule_id",
            f"IF(position = 0, '{_PARSE_ERROR_MESSAGE}', coalesce(fault, reason)) AS reason",
        )

    def measured(self, df: DataFrame, row_key: str | None = None) -> DataFrame:
        """Return ``screened`` with each proposed rule's ``n_applicable`` and ``n_violations`` instead of its id."""
        counts_df = measure_rules(df, self.rules, row_key)
        output_cols = (
            "reply_id",
            "position",
            "model_name",
            "status",
            "n_applicable",
            "n_violations",
            "reason",
        )
        return self.screened().join(counts_df, "rule_id", "left").select(*output_cols)


def _parse_replies(replies: DataFrame) -> DataFrame:
    """Parse replies into ``reply_id``, ``model_name``, ``position`` and a ``claim`` struct with JSON string bounds."""
    # The parser ignores anything after the first value. To reject trailing text, wrap the reply in an array
    # ending with a sentinel that the reply cannot contain (its own MD5 hash).
    wrapped_json = "try_parse_json(concat('[', response, ',\"', md5(response), '\"]'))"
    is_fully_parsed = (
        f"size(parts) = 2 AND {_variant_as_string('get(parts, 1)')} = md5(response)"
    )
    all_objects = "forall(items, item -> coalesce(startswith(schema_of_variant(item), 'OBJECT'), false))"
    parsed_df = (
        replies.selectExpr(
            "reply_id",
            "model_name",
            "response",
            f"{_variant_as_array(wrapped_json)} AS parts",
        )
        .selectExpr(
            "reply_id",
            "model_name",
            f"IF({is_fully_parsed}, {_variant_as_array('get(parts, 0)')}, NULL) AS items",
        )
        .selectExpr(
            "reply_id",
            "model_name",
            f"{pushdown_barrier(f'IF({all_objects}, items, NULL)')} AS items",
        )
    )
    items_df = parsed_df.where("items IS NULL OR size(items) > 0").selectExpr(
        "*", "posexplode_outer(items) AS (place, item)"
    )

    def extract_field(key: str) -> Sql:
        return f"try_variant_get(item, '$.{key}')"

    def extract_bound(key: str) -> Sql:
        return f"IF({_variant_as_string(extract_field('kind'))} = 'range', nullif(to_json({extract_field(key)}), 'null'), NULL)"

    columns = f"transform({_variant_as_array(extract_field('columns'))}, name -> {_variant_as_string('name')})"
    suggestion = struct(
        {
            "kind": _variant_as_string(extract_field("kind")),
            "names": columns,
            "lo": extract_bound("lo"),
            "hi": extract_bound("hi"),
        }
    )
    position = "coalesce(place + 1, 0) AS position"
    return items_df.selectExpr(
        "reply_id", "model_name", position, f"{pushdown_barrier(suggestion)} AS claim"
    )


def _variant_as_array(value: Sql) -> Sql:
    return f"try_variant_get({value}, '$', 'array<variant>')"


def _variant_as_string(value: Sql) -> Sql:
    return f"IF(schema_of_variant({value}) = 'STRING', try_variant_get({value}, '$', 'string'), NULL)"


def _fault(schema: StructType) -> Sql:
    """Build an expression for the first validation error of a ``claim``, or null if it is valid for the schema."""
    error_conditions = {
        "a suggestion needs a kind and a list of column names": (
            "claim.kind IS NULL OR coalesce(exists(claim.names, name -> name IS NULL), true)"
        ),
        "unknown kind": f"NOT {is_in('claim.kind', map(literal, _KINDS))}",
        "unknown column": f"exists(claim.names, name -> NOT {is_in('name', map(literal, schema.names))})",
    }
    for kind in _KINDS:
        types = SIGNATURES[kind].types
        signature_checks = [
            f"size(claim.names) = {len(types)}" if types else "size(claim.names) > 0"
        ]
        for i, expected_type in enumerate(types or ()):
            compatible_cols = (
                literal(field.name)
                for field in schema
                if isinstance(field.dataType, expected_type)
            )
            signature_checks.append(is_in(f"get(claim.names, {i})", compatible_cols))
        error_conditions[f"{kind} needs {SIGNATURES[kind].wording}"] = (
            f"claim.kind = {literal(kind)} AND NOT {all_of(signature_checks)}"
        )
    error_conditions |= {
        "bounds must be numbers": f"NOT {matches('claim.lo', _NUMBER_PATTERN)} OR NOT {matches('claim.hi', _NUMBER_PATTERN)}",
        "range needs one or two finite bounds": "claim.kind = 'range' AND coalesce(claim.lo, claim.hi) IS NULL",
        "lo exceeds hi": "try_cast(claim.lo AS DOUBLE) > try_cast(claim.hi AS DOUBLE)",
    }
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(reason)}' for reason, condition in error_conditions.items())} END"


@contextmanager
def _allow_duplicate_keys(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow duplicate JSON keys, keeping the last value. This is only configurable per session."""
    with _PARSE_LOCK:
        previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)
