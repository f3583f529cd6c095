"""Compliance check that detects personally identifiable information (PII) in free-text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.functions.contacts import count_emails, count_phones
from tablewash.functions.sql import array, count_where, literal, quote, struct
from tablewash.operators.reshape import summarize

_PII_COUNTERS = {"email": count_emails, "phone": count_phones}


def count_personal_identifiers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count email addresses and phone numbers in the full text of each value, without exposing the matches.

    Returns one row per ``column_name`` and ``check_name``, with ``n_rows``, ``n_applicable`` (non-null rows),
    ``n_violations`` (rows with at least one match) and ``n_matches``.
    """
    select_exprs, agg_exprs = [], {}
    for index, name in enumerate(columns):
        select_exprs.append(f"{quote(name)} IS NOT NULL AS given{index}")
        checks = []
        for check_name, count_matches in _PII_COUNTERS.items():
            count_column = f"{check_name}{index}"
            select_exprs.append(f"{count_matches(quote(name))} AS {count_column}")
            metrics = {
                "check_name": literal(check_name),
                "n_rows": "count(*)",
                "n_applicable": count_where(f"given{index}"),
                "n_violations": count_where(f"{count_column} > 0"),
                "n_matches": f"coalesce(sum({count_column}), 0)",
            }
            checks.append(struct(metrics))
        agg_exprs[name] = {"checks": array(checks)}
    return summarize(df.selectExpr(*select_exprs), agg_exprs).selectExpr(
        "column_name", "inline(checks)"
    )
