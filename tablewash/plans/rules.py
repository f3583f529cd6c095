"""Data quality rules: a constraint on a table and the action to take on rows that violate it.

A rule *applies* to rows with no missing values in its columns (``not_null`` applies to all rows), and only
those rows can *violate* it. Below, a, b and c are the rule's columns, in order:

================  ==========================  ==========================================================
kind              columns                     violated when
================  ==========================  ==========================================================
not_null          any                         a is null or NaN
non_negative      number                      a < 0
range             number                      a < lo or a > hi; one bound may be omitted
column_order      two timestamps or dates     a is not before b (equal *dates* pass)
sum               three decimals              a differs from b + c
pattern           string                      a does not fully match the Java regular expression
allowed_values    string                      a is not in the list
label             string                      a has uppercase, or leading/trailing spaces, tabs or NBSPs
type              string                      a cannot be parsed as data_type
unique            one or more                 another row has the same values
monotonic         number, any, timestamp      a < the previous a, partitioned by b and ordered by c
================  ==========================  ==========================================================

All but the last two are *row rules*: they are evaluated row by row and can specify an action.
``flag`` changes nothing, ``drop`` removes the row, ``set_null`` and ``fill`` replace a, ``abs`` takes its absolute
value, ``clip`` clamps it to the violated bound and ``swap`` exchanges a and b. ``tidy`` trims and lowercases
a label. ``convert`` casts the whole column to data_type, producing null where the rule is violated.

Three actions are cross-row. For ``not_null``, ``fill_median`` imputes the lower median of the ``group_by`` group,
and ``fill_forward`` the group's most recent earlier value by ``order_by``. Rows with a missing grouping or ordering
value are neither filled nor used for filling. For ``unique``, ``keep_latest`` deduplicates, keeping the last row
by ``order_by``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from decimal import Decimal, InvalidOperation

TABLE_KINDS = ("unique", "monotonic")
CROSS_ROW_ACTIONS = ("fill_median", "fill_forward", "keep_latest")


@dataclass(frozen=True)
class Rule:
    """A data quality rule. The ``usability`` module checks whether it can run against a given schema.

    ``sources`` lists who proposed the rule, and ``decision_id`` identifies the decision that set its status.
    """

    rule_id: str
    kind: str
    column_names: tuple[str, ...]
    lo: Decimal | None = None
    hi: Decimal | None = None
    pattern: str | None = None
    allowed_values: tuple[str, ...] | None = None
    action: str = "flag"
    fill_value: str | None = None
    priority: int = 100
    status: str = "proposed"
    rationale: str | None = None
    sources: tuple[str, ...] = ()
    decision_id: int | None = None
    data_type: str | None = None
    group_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        """Normalize list fields to tuples and numeric bounds to exact decimals."""
        for name in (
            "column_names",
            "allowed_values",
            "sources",
            "group_by",
            "order_by",
        ):
            items = getattr(self, name)
            if isinstance(items, str):
                raise ValueError(
                    f"rule {self.rule_id!r}: {name} must be a list, not the text {items!r}"
                )
            object.__setattr__(
                self,
                name,
                (
                    None
                    if items is None and name == "allowed_values"
                    else tuple(items or ())
                ),
            )
        for name in ("lo", "hi"):
            bound = getattr(self, name)
            try:
                object.__setattr__(
                    self, name, None if bound is None else Decimal(str(bound))
                )
            except InvalidOperation:
                raise ValueError(
                    f"rule {self.rule_id!r}: {name} must be a number, not {bound!r}"
                ) from None

    @property
    def is_row_rule(self) -> bool:
        """Whether the rule can be evaluated on each row independently."""
        return self.kind not in TABLE_KINDS

    @property
    def acts_across_rows(self) -> bool:
        """Whether the action's result for a row depends on other rows."""
        return self.action in CROSS_ROW_ACTIONS

    @property
    def removes_rows(self) -> bool:
        """Whether the action drops rows."""
        return self.action in ("drop", "keep_latest")

    @property
    def used_columns(self) -> tuple[str, ...]:
        """All columns needed to evaluate the rule and apply its action."""
        return (*self.column_names, *self.group_by, *self.order_by)


def make_rule(kind: str, *column_names: str, **settings: object) -> Rule:
    """Create a rule with an id derived from its kind, columns and bounds, so identical proposals share an id."""
    rule = Rule("", kind, column_names, **settings)
    bounds = (
        f"[{_format_bound(rule.lo)}..{_format_bound(rule.hi)}]"
        if kind == "range"
        else ""
    )
    return replace(rule, rule_id=f"{kind}({','.join(column_names)}){bounds}")


def filter_by_status(rules: Iterable[Rule], status: str) -> list[Rule]:
    """Return the rules with the given status: ``accepted``, ``proposed`` or ``rejected``."""
    return [rule for rule in rules if rule.status == status]


def sort_by_run_order(rules: Iterable[Rule]) -> list[Rule]:
    """Sort rules into run order: by ascending priority, then by id."""
    return sorted(rules, key=lambda rule: (rule.priority, rule.rule_id))


def _format_bound(bound: Decimal | None) -> str:
    if bound is None:
        return ""
    digits = f"{bound:f}" if bound else "0"
    return digits.rstrip("0").rstrip(".") if "." in digits else digits
