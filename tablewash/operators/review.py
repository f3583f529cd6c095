"""Apply a log of reviewer decisions to determine which rules may run.

A log has ``decision_id``, ``rule_id``, ``decision``, ``decided_at`` and any of the editable fields. Only a rule's
latest ``accept``, ``edit`` or ``reject`` applies. An edit accepts the stored rule and overrides its fields with the
edit's non-null values; earlier edits are ignored. A rule with no decision keeps its status, so a proposed rule
never runs without review.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tablewash.frames import aggregate, collect_small, with_columns
from tablewash.plans.rules import Rule

_EDITABLE = ("lo", "hi", "fill_value", "action")


class Review(NamedTuple):
    """All rules with their latest decisions applied, and the rule IDs in the log that match no rule."""

    rules: list[Rule]
    unknown_rule_ids: list[str]


def apply_decisions(rules: Iterable[Rule], decisions_df: DataFrame) -> Review:
    """Apply the latest decision to each rule in a job's configuration."""
    latest_decisions = {
        row.rule_id: row
        for row in collect_small(_latest(decisions_df).select("rule_id", "_latest.*"))
    }
    updated_rules = [
        _apply_decision(rule, latest_decisions.pop(rule.rule_id, None))
        for rule in rules
    ]
    return Review(updated_rules, sorted(latest_decisions))


def merge_decisions(rules_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Apply the latest decision to each row of a rule table and record its ``decision_id``."""
    update_exprs = {
        name: f"coalesce(IF(_latest.decision = 'edit', CAST(_latest.{name} AS {data_type}), NULL), {name})"
        for name, data_type in rules_df.dtypes
        if name in _EDITABLE and name in decisions_df.columns
    }
    new_status = "IF(_latest.decision = 'reject', 'rejected', 'accepted')"
    previous_decision_id = (
        "decision_id" if "decision_id" in rules_df.columns else "NULL"
    )
    update_exprs |= {
        "status": f"IF(_latest IS NULL, status, {new_status})",
        "decision_id": f"coalesce(_latest.decision_id, {previous_decision_id})",
    }
    joined_df = with_columns(
        rules_df.join(_latest(decisions_df), "rule_id", "left"), update_exprs
    )
    return joined_df.select(*dict.fromkeys([*rules_df.columns, "decision_id"]))


def find_unknown_rule_ids(rules_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return each ``rule_id`` that has a decision but is not in the rule table."""
    return _latest(decisions_df).join(rules_df, "rule_id", "anti").select("rule_id")


def _latest(decisions_df: DataFrame) -> DataFrame:
    fields = ", ".join(
        [
            "decision_id",
            "decision",
            *(name for name in _EDITABLE if name in decisions_df.columns),
        ]
    )
    valid_df = decisions_df.where("decision IN ('accept', 'edit', 'reject')")
    return aggregate(
        valid_df,
        ["rule_id"],
        f"max_by(struct({fields}), struct(decided_at, decision_id)) AS _latest",
    )


def _apply_decision(rule: Rule, decision: Row | None) -> Rule:
    if decision is None:
        return rule
    if decision.decision == "edit":
        edits = {
            name: value
            for name, value in decision.asDict().items()
            if name in _EDITABLE and value is not None
        }
        fill_value_reset = (
            {"fill_value": None} if edits.get("action", "fill") != "fill" else {}
        )
        rule = replace(rule, **edits | fill_value_reset)
    status = "rejected" if decision.decision == "reject" else "accepted"
    return replace(rule, status=status, decision_id=decision.decision_id)
