"""DuckDB reference queries for the results in ``templates``."""

from tablewash.queries.common_sql import (
    SqlRule,
    count_where,
    is_missing,
    has_duplicate_key,
    union_all,
)


class _TableChecks:
    """SQL builder for a table's named validation checks."""

    def __init__(self, table: str, **checks: SqlRule) -> None:
        self._table, self._checks = table, checks

    def report(self) -> str:
        n_rows = f"(SELECT count(*) FROM {self._table})"
        return union_all(
            f"SELECT '{name}' AS check_name, {n_rows} AS n_rows, * FROM {check.counts(self._table)}"
            for name, check in self._checks.items()
        )

    def failures(
        self, template_name: str, id_column: str, line_number_expr: str = "NULL"
    ) -> str:
        failure_exprs = ", ".join(
            f"IF({check.breaks}, '{name}', NULL)"
            for name, check in self._checks.items()
        )
        return f"""SELECT '{template_name}' AS template, {id_column} AS record_id, {line_number_expr}::INT AS line_number,
            list_sort(list_filter([{failure_exprs}], lambda name: name IS NOT NULL)) AS failed FROM {self._table}"""


_FINANCIAL = _TableChecks(
    "ledger_entries",
    amounts_present=SqlRule("", "net + tax + gross IS NULL"),
    non_negative=SqlRule("coalesce(net,tax,gross)", "net < 0 OR tax < 0 OR gross < 0"),
    whole_cents=SqlRule(
        "coalesce(net,tax,gross)",
        "net != round(net, 2) OR tax != round(tax, 2) OR gross != round(gross, 2)",
    ),
    adds_up=SqlRule("net tax gross", "gross != net + tax"),
    unique_entry=SqlRule("", has_duplicate_key("entry_id")),
)

_HEALTHCARE = _TableChecks(
    "admissions",
    born_before_admission=SqlRule("birth_date admit_date", "birth_date > admit_date"),
    admitted_before_discharge=SqlRule(
        "admit_date discharge_date", "admit_date > discharge_date"
    ),
    heart_rate=SqlRule("heart_rate", "heart_rate < 20 OR heart_rate > 250"),
    temperature=SqlRule("temperature_c", "temperature_c < 30 OR temperature_c > 45"),
    code_shape=SqlRule(
        "diagnosis_code",
        "NOT regexp_full_match(diagnosis_code, '[A-Z][0-9][0-9]([.][0-9]{1,4})?')",
    ),
    unique_admission=SqlRule("admission_id", has_duplicate_key("admission_id")),
)

_GEOGRAPHIC = _TableChecks(
    "trips LEFT JOIN zones USING (zone_id)",
    latitude=SqlRule("pickup_lat", "abs(pickup_lat) > 90"),
    longitude=SqlRule("pickup_lon", "abs(pickup_lon) > 180"),
    whole_point=SqlRule(
        "", f"{is_missing('pickup_lat')} != {is_missing('pickup_lon')}"
    ),
    known_zone=SqlRule("zone_id", "district IS NULL"),
    inside_zone=SqlRule(
        "pickup_lat pickup_lon district",
        "pickup_lat < min_lat OR pickup_lat > max_lat OR pickup_lon < min_lon OR pickup_lon > max_lon",
    ),
)

_ECOMMERCE = _TableChecks(
    "lineitem LEFT JOIN orders ON l_orderkey = o_orderkey",
    positive_quantity=SqlRule("l_quantity", "l_quantity <= 0"),
    discount_range=SqlRule("l_discount", "l_discount < 0 OR l_discount > 1"),
    known_order=SqlRule("l_orderkey", "o_orderkey IS NULL"),
    shipped_after_order=SqlRule("l_shipdate o_orderdate", "l_shipdate < o_orderdate"),
    unique_line=SqlRule(
        "l_orderkey l_linenumber", has_duplicate_key("l_orderkey, l_linenumber")
    ),
)

FINANCIAL_CHECKS = _FINANCIAL.report()
HEALTHCARE_CHECKS = _HEALTHCARE.report()
GEOGRAPHIC_CHECKS = _GEOGRAPHIC.report()
ECOMMERCE_CHECKS = _ECOMMERCE.report()

_FAILURES = [
    _FINANCIAL.failures("financial", "entry_id"),
    _HEALTHCARE.failures("healthcare", "admission_id"),
    _GEOGRAPHIC.failures("geographic", "row_id"),
    _ECOMMERCE.failures("ecommerce", "l_orderkey", "l_linenumber"),
]
QUARANTINED_BY_TEMPLATES = f"""
SELECT * EXCLUDE (failed), array_to_string(failed, ',') AS failed_checks, len(failed)::INT AS n_failed
FROM ({union_all(_FAILURES)}) WHERE len(failed) > 0
"""

_PII_EXTRACTORS = {
    "email": "regexp_extract_all(v, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')",
    "phone": """list_filter(regexp_extract_all(v, '[0-9]([ )-]{0,2}[0-9])*'),
        lambda run: length(regexp_replace(run, '[^0-9]', '', 'g')) BETWEEN 10 AND 15)""",
}

PERSONAL_IDENTIFIERS = union_all(
    f"""SELECT '{name}' AS column_name, '{check_name}' AS check_name, count(*) AS n_rows, count(v) AS n_applicable,
        {count_where("k > 0")} AS n_violations, coalesce(sum(k), 0)::BIGINT AS n_matches
    FROM (SELECT v, len({extract_expr}) AS k FROM (SELECT {name} AS v FROM trips))"""
    for name in ("note", "zone_name")
    for check_name, extract_expr in _PII_EXTRACTORS.items()
)


def _priced_event_checks_sql(
    table: str, key: str, amount: str, event_time: str, max_amount: int
) -> str:
    table_checks = _TableChecks(
        table,
        id_present=SqlRule("", f"{key} IS NULL"),
        amount_range=SqlRule(amount, f"{amount} < 0 OR {amount} > {max_amount}"),
        moment_plausible=SqlRule(
            event_time,
            f"{event_time} < DATE '2001-01-01' OR {event_time} >= DATE '2031-01-01'",
        ),
        unique_event=SqlRule(
            f"{key} {event_time}", has_duplicate_key(f"{key}, {event_time}")
        ),
    )
    return f"SELECT '{table}' AS table_name, * FROM ({table_checks.report()})"


PRICED_EVENT_CHECKS = union_all(
    [
        _priced_event_checks_sql("trips", "trip_id", "total", "start_time", 500),
        _priced_event_checks_sql(
            "ledger_entries", "entry_id", "gross", "posted_at", 10_000
        ),
        _priced_event_checks_sql(
            "lineitem", "l_orderkey", "l_extendedprice", "l_shipdate", 100_000
        ),
    ]
)
