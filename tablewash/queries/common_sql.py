"""SQL fragments shared by the DuckDB reference queries.

They are written from the specification and share no code with the Spark implementation. The stored rules are
hard-coded here so that a bug in parsing or ordering rules causes a result mismatch.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from tablewash.queries.tables import FLEET_CSV_COLUMNS

TRIP_COLUMNS = {"row_id": "bigint", **FLEET_CSV_COLUMNS, "received_at": "timestamp_ntz"}
TRIP_SELECT_LIST = ", ".join(TRIP_COLUMNS)
SAMPLING_HASH = "(('0x' || left(md5('42:' || row_id), 8))::BIGINT / 4294967296.0)"
IS_INVALID_TRIP = "coalesce(fare IS NULL OR fare < 0 OR passenger_count NOT BETWEEN 1 AND 6 OR start_time >= end_time, false)"


def union_all(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def is_missing(column: str) -> str:
    """Build a predicate that is true when a column of any type is null or a floating-point NaN."""
    return f"({column} IS NULL OR (typeof({column}) = 'DOUBLE' AND {column}::VARCHAR LIKE '%nan'))"


def finite_values(columns: Iterable[str], table: str = "trips", keep: str = "") -> str:
    """Build a query that unpivots the columns' finite values into ``column_name`` and ``x``."""
    return union_all(
        f"SELECT {keep} '{column}' AS column_name, {column}::DOUBLE AS x FROM {table} WHERE isfinite({column}::DOUBLE)"
        for column in columns
    )


def quantile_sql(numerator: int, denominator: int, expr: str = "x") -> str:
    """Build an aggregate that returns the value at rank ``ceiling(n * numerator / denominator)``."""
    return f"list_sort(list({expr}))[(count(*) * {numerator} + {denominator - 1}) // {denominator}]"


def parse_date_sql(expr: str, date_format: str) -> str:
    """Build an expression that parses a string as a date in the given format, returning null if invalid."""
    pattern, strptime_format = {
        "yyyy-MM-dd": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        "MM/dd/yyyy": ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
        "dd-MMM-yyyy": ("[0-9]{2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    }[date_format]
    matches_format = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '0000')"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '{strptime_format}')::DATE END"


def strict_cast_sql(expr: str, data_type: str) -> str:
    """Build an expression that strictly casts a string to ``data_type``, returning null if invalid."""
    if data_type == "string":
        return expr
    if data_type == "date":
        return f"coalesce({', '.join(parse_date_sql(expr, fmt) for fmt in ('yyyy-MM-dd', 'MM/dd/yyyy', 'dd-MMM-yyyy'))})"
    pattern = {
        "int": "-?[0-9]+",
        "bigint": "-?[0-9]+",
        "double": "-?[0-9]+([.][0-9]+)?",
        "decimal(12,2)": "-?[0-9]+([.][0-9][0-9]?0*)?",
        "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
        "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    }[data_type]
    matches_format = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000-')"
    )
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS {data_type.removesuffix('_ntz')}) END"


def normalize_spaces_sql(expr: str) -> str:
    """Build an expression that collapses repeated spaces, trims spaces and converts empty strings to null."""
    return f"nullif(trim(regexp_replace({expr}, ' +', ' ', 'g'), ' '), '')"


def value_pattern_sql(expr: str) -> str:
    """Build an expression that replaces ASCII letters with A and digits with 9."""
    return f"regexp_replace(regexp_replace({expr}, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g')"


def rows_differ(left: str, right: str, columns: Iterable[str] = TRIP_COLUMNS) -> str:
    """Build a null-safe predicate that is true when two aliased rows differ in any of the given columns."""
    return (
        "("
        + " OR ".join(
            f"{left}.{column} IS DISTINCT FROM {right}.{column}" for column in columns
        )
        + ")"
    )


def has_duplicate_key(key_columns: str) -> str:
    """Build a predicate that is true when another row has the same key."""
    return f"count(*) OVER (PARTITION BY {key_columns}) > 1"


def decreases_within_group(expr: str, partition_by: str) -> str:
    """Build a predicate that is true when a value is below the previous one in its group, ordered by start time."""
    return f"{expr} < lag({expr}) OVER (PARTITION BY {partition_by} ORDER BY start_time, row_id)"


class SqlRule(NamedTuple):
    """A rule expressed in SQL: its required columns, violation predicate, action and column updates."""

    needs: str
    broken: str
    action: str = "flag"
    writes: Mapping[str, str] = {}

    @property
    def applies(self) -> str:
        """Predicate that is true when none of the required columns is null or NaN."""
        return (
            " AND ".join(f"NOT {is_missing(column)}" for column in self.needs.split())
            or "true"
        )

    @property
    def breaks(self) -> str:
        """Predicate that is true when a row-level rule is violated. Never evaluates to null."""
        return f"({self.applies} AND ({self.broken}))"

    @property
    def alters(self) -> str:
        """Predicate that is true when the action changes a value."""
        any_changed = " OR ".join(
            f"{column} IS DISTINCT FROM {expr}" for column, expr in self.writes.items()
        )
        return f"({self.breaks} AND ({any_changed}))" if any_changed else "false"

    @property
    def drops(self) -> str:
        """Predicate that is true when the action drops the row."""
        return self.breaks if self.action == "drop" else "false"

    def counts(self, table: str = "trips") -> str:
        """Build a subquery that computes ``n_applicable`` and ``n_violations`` for a table."""
        violation_flags = (
            f"SELECT {self.broken} AS bad FROM {table} WHERE {self.applies}"
        )
        return f"(SELECT count(*) AS n_applicable, {count_where('bad')} AS n_violations FROM ({violation_flags}))"

    def violations(self, table: str = "trips") -> str:
        """Build a scalar subquery that counts the violating rows in a table."""
        return f"(SELECT n_violations FROM {self.counts(table)})"


def _make_clip_rule(column: str, lo: float, hi: float) -> SqlRule:
    return SqlRule(
        column,
        f"{column} NOT BETWEEN {lo} AND {hi}",
        "clip",
        {column: f"least(greatest({column}, {lo}), {hi})"},
    )


def _make_fill_rule(column: str, fill_value: str) -> SqlRule:
    return SqlRule("", is_missing(column), "fill", {column: fill_value})


_ALLOWED_PAYMENT_TYPES = "('card', 'cash', 'wallet', 'voucher', 'invoice')"

# Stored rules compatible with the trips schema, grouped by status and listed in execution order.
ACCEPTED_RULES = {
    "time_order": SqlRule("start_time end_time", "start_time >= end_time", "drop"),
    "fare_sign": SqlRule("fare", "fare < 0", "abs", {"fare": "-fare"}),
    "tip_sign": SqlRule("tip", "tip < 0", "abs", {"tip": "-tip"}),
    "fare_present": _make_fill_rule("fare", "0"),
    "passengers": _make_clip_rule("passenger_count", 1, 6),
    "fare_cap": SqlRule("fare", "fare > 500", "clip", {"fare": "500"}),
    "distance_range": SqlRule(
        "distance_km",
        "distance_km NOT BETWEEN 0 AND 230",
        "set_null",
        {"distance_km": "NULL"},
    ),
    "latitude_range": SqlRule(
        "pickup_lat", "abs(pickup_lat) > 90", "set_null", {"pickup_lat": "NULL"}
    ),
    "distance_present": SqlRule("", is_missing("distance_km"), "drop"),
    "payment_known": SqlRule(
        "payment_type",
        f"payment_type NOT IN {_ALLOWED_PAYMENT_TYPES}",
        "set_null",
        {"payment_type": "NULL"},
    ),
    "payment_present": _make_fill_rule("payment_type", "'cash'"),
    "date_year_first": SqlRule(
        "trip_date", "NOT regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    ),
    "total_adds_up": SqlRule("total fare tip", "total != fare + tip"),
    "odometer_rises": SqlRule(
        "odometer_km vehicle_id start_time",
        decreases_within_group("odometer_km", "vehicle_id"),
    ),
    "trip_once": SqlRule("trip_id", has_duplicate_key("trip_id")),
}
PROPOSED_RULES = {
    "time_swap": SqlRule(
        "start_time end_time",
        "start_time >= end_time",
        "swap",
        {"start_time": "end_time", "end_time": "start_time"},
    ),
    "passengers_present": _make_fill_rule("passenger_count", "1"),
    "passengers_pair": _make_clip_rule("passenger_count", 1, 2),
    "fare_usual": _make_clip_rule("fare", 7.5, 25),
    "tip_cap": _make_clip_rule("tip", 0, 22),
    "note_present": SqlRule("", "note IS NULL", "drop"),
    "point_present": SqlRule("", is_missing("pickup_lon"), "drop"),
    "rating_digit": SqlRule(
        "rating",
        "NOT regexp_full_match(rating, '[1-5]')",
        "set_null",
        {"rating": "NULL"},
    ),
    "zone_named": _make_fill_rule("zone_name", "'no'"),
    "one_ride_at_a_time": SqlRule(
        "vehicle_id start_time", has_duplicate_key("vehicle_id, start_time")
    ),
    "rider_once": SqlRule("rider_id", has_duplicate_key("rider_id")),
}
REJECTED_RULES = {
    "tip_required": SqlRule("tip", "tip < 0.01", "drop"),
    "card_only": SqlRule("payment_type", "payment_type != 'card'", "drop"),
}
ACCEPTED_ROW_RULES = {
    rule_id: rule
    for rule_id, rule in ACCEPTED_RULES.items()
    if " OVER " not in rule.broken
}
SURGE_RANGE = _make_clip_rule("surge", 1, 5)

# Stored rules after applying the review decisions, excluding flag-only rules.
APPROVED_RULES = [
    PROPOSED_RULES["time_swap"],
    *(
        ACCEPTED_RULES[rule_id]
        for rule_id in ("time_order", "tip_sign", "fare_present")
    ),
    PROPOSED_RULES["passengers_present"],
    _make_clip_rule("passenger_count", 1, 4),
    ACCEPTED_RULES["fare_cap"],
    _make_clip_rule("tip", 0, 59),
    *(ACCEPTED_RULES[rule_id] for rule_id in ("distance_range", "latitude_range")),
    SqlRule("distance_km", "distance_km NOT BETWEEN 0.1::DOUBLE AND 70", "drop"),
    *(ACCEPTED_RULES[rule_id] for rule_id in ("distance_present", "payment_known")),
    _make_fill_rule("payment_type", "'invoice'"),
    PROPOSED_RULES["rating_digit"],
    _make_fill_rule("zone_name", "'Unnamed'"),
]


def build_cleaning_ctes(rules: Sequence[SqlRule], table: str = "trips") -> str:
    """Build chained CTEs: ``s0`` (the input), ``s1`` (after the first rule) and so on, ending with ``clean``."""
    ctes = [f"s0 AS (SELECT * FROM {table})"]
    for index, rule in enumerate(rules):
        updates = [
            f"CASE WHEN {rule.breaks} THEN {expr} ELSE {column} END AS {column}"
            for column, expr in rule.writes.items()
        ]
        replace_clause = f"REPLACE ({', '.join(updates)})" if updates else ""
        ctes.append(
            f"s{index + 1} AS MATERIALIZED (SELECT * {replace_clause} FROM s{index} WHERE NOT {rule.drops})"
        )
    return ",\n".join([*ctes, f"clean AS (SELECT * FROM s{len(rules)})"])


CLEANING_CTES = build_cleaning_ctes(list(ACCEPTED_RULES.values()))

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_UNQUOTE_TEMPLATE = """nullif(CASE WHEN starts_with({0}, '"') THEN replace({0}[2:-2], '""', '"') ELSE {0} END, '')"""
# Defines ``records`` (with ``well_formed``) and ``fields`` (the well-formed records, split into string columns).
CSV_FIELD_CTES = f"""
records AS (
    SELECT file_id, line, regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{18}}') AS well_formed
    FROM trip_csv WHERE line NOT IN ('', '{",".join(FLEET_CSV_COLUMNS)}')
),
fields AS MATERIALIZED (
    SELECT file_id, line,
        {", ".join(f"{_UNQUOTE_TEMPLATE.format(f'raw[{i}]')} AS {column}" for i, column in enumerate(FLEET_CSV_COLUMNS, 1))}
    FROM (SELECT *, regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1) AS raw FROM records WHERE well_formed)
)"""
CSV_VALUES = ", ".join(
    f"{strict_cast_sql(column, data_type)} AS {column}"
    for column, data_type in FLEET_CSV_COLUMNS.items()
)
CSV_TYPE_MISMATCH_COLUMN = "CASE {} END".format(
    " ".join(
        f"WHEN {column} IS NOT NULL AND {strict_cast_sql(column, data_type)} IS NULL THEN '{column}'"
        for column, data_type in FLEET_CSV_COLUMNS.items()
    )
)


def inferred_types(table: str, columns: Collection[str]) -> str:
    """Build a subquery with each string column's counts, inferred type, cast success rate and numeric min and max."""
    types = {
        "bigint": "bigint",
        "double": "double",
        "boolean": "boolean",
        "date": "date",
        "timestamp": "timestamp_ntz",
    }
    unpivoted = union_all(
        f"SELECT '{column}' AS column_name, {column} AS v, true AS is_cell FROM {table}"
        for column in columns
    )
    candidates = union_all(
        f"""SELECT column_name, {priority} AS place, count(is_cell) AS n_rows, n_rows - count(v) AS n_missing,
            '{type_name}' AS inferred_type, count({strict_cast_sql("v", data_type)}) / nullif(count(v), 0) AS share,
            min({strict_cast_sql("v", data_type) if priority < 2 else "NULL"})::DOUBLE AS min_number,
            max({strict_cast_sql("v", data_type) if priority < 2 else "NULL"})::DOUBLE AS max_number
        FROM unnest({list(columns)}) AS names(column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name"""
        for priority, (type_name, data_type) in enumerate(
            (types | {"string": "string"}).items()
        )
    )
    return f"""(WITH cells AS MATERIALIZED ({unpivoted})
    SELECT * EXCLUDE (place) FROM ({candidates}) WHERE share >= 0.95 OR inferred_type = 'string'
    QUALIFY place = min(place) OVER (PARTITION BY column_name))"""
