"""Tests for model suggestions, rule discovery and refinement. All model replies are synthetic."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql.types import StructType

from tablewash.frames import create_local_dataframe
from tablewash.jobs.refinement import refine_stored_ranges
from tablewash.jobs.rules import suggest_rules_with_models, discover_dataset
from tablewash.operators.discovery.prompts import build_column_prompts
from tablewash.operators.discovery.scoring import measure_agreement
from tablewash.operators.discovery.suggestions import Suggestions
from tablewash.plans.rules import Rule, make_rule
from tablewash.queries import discovery
from tablewash.queries.tables import MEASURES, load_table, table_path
from tablewash.sources.rule_store import load_rules
from tests.helpers import assert_rows_equal, collect_by_key, collect_records
from tests.plain_rules import get_applicable_rows, get_violating_row_ids, is_missing


class ReferenceSuggestions:
    """Pure-Python reference that parses stored model replies and evaluates their rules against the trips."""

    def __init__(self, spark, input_dir: str) -> None:
        trips_df = load_table(spark, input_dir, "trips")
        self.folder = input_dir
        self.schema = trips_df.schema
        self.trips = collect_records(trips_df)
        self.entries = []
        self.models = set()
        self.backers = defaultdict(set)
        for reply in collect_records(load_table(spark, input_dir, "model_replies")):
            self.models.add(reply["model_name"])
            for position, status, rule in self._screen(reply["response"]):
                self.entries.append(
                    (reply["reply_id"], position, reply["model_name"], status, rule)
                )
                if rule:
                    self.backers[rule].add(reply["model_name"])

    def counts(self, rule: Rule | None) -> tuple:
        return (
            (
                len(get_applicable_rows(rule, self.trips)),
                len(get_violating_row_ids(rule, self.trips)),
            )
            if rule
            else (None, None)
        )

    def _fits(self, rule: Rule) -> bool:
        type_codes = {
            "long": "n",
            "integer": "n",
            "double": "n",
            "decimal": "d",
            "timestamp_ntz": "t",
            "string": "s",
        }
        column_types = {
            field.name: type_codes[field.dataType.typeName()] for field in self.schema
        }
        patterns = {
            "not_null": "[ndts]",
            "non_negative": "[nd]",
            "column_order": "tt",
            "sum": "ddd",
            "unique": "[ndts]+",
        }
        patterns["monotonic"] = "[nd][ndts]t"
        if (
            bounds := [bound for bound in (rule.lo, rule.hi) if bound is not None]
        ) and bounds == sorted(bounds):
            patterns["range"] = "[nd]"
        signature = "".join(column_types.get(name, "?") for name in rule.column_names)
        return rule.kind in patterns and bool(
            re.fullmatch(patterns[rule.kind], signature)
        )

    def _screen(self, response: str | None):
        try:
            items = json.loads(response)
        except (TypeError, ValueError):
            items = None
        if not isinstance(items, list):
            yield 0, "unreadable", None
            return
        for position, item in enumerate(items, start=1):
            bounds = {key: item.get(key) for key in ("lo", "hi")}
            has_numeric_bounds = not any(
                isinstance(bound, str) for bound in bounds.values()
            )
            rule = (
                make_rule(item.get("kind"), *item["columns"], **bounds)
                if has_numeric_bounds
                else None
            )
            is_valid = rule and self._fits(rule)
            yield (
                (position, "proposed", rule)
                if is_valid
                else (position, "invalid", None)
            )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def recorded(request, spark) -> ReferenceSuggestions:
    return ReferenceSuggestions(spark, request.getfixturevalue(request.param))


def get_rule_key(rule: Rule) -> tuple:
    return (
        rule.kind,
        ",".join(rule.column_names),
        *(None if b is None else float(b) for b in (rule.lo, rule.hi)),
    )


def test_validated_suggestions_match_reference(spark, recorded):
    result_df = discovery.rule_suggest(spark, recorded.folder)
    assert_rows_equal(
        result_df.drop("reason"),
        [(*entry, *recorded.counts(rule)) for *entry, rule in recorded.entries],
    )
    assert all(
        (row["reason"] is None) == (row["status"] == "proposed")
        for row in collect_records(result_df)
    )


def test_rule_confidence_matches_reference(spark, recorded):
    expected = []
    for rule, models in recorded.backers.items():
        n_applicable, n_violations = recorded.counts(rule)
        ratios = (
            n_applicable / len(recorded.trips),
            1 - n_violations / n_applicable,
            len(models) / len(recorded.models),
        )
        expected.append((*get_rule_key(rule), len(models), *ratios, math.prod(ratios)))
    assert_rows_equal(discovery.rule_confidence(spark, recorded.folder), expected)


def test_rule_agreement_matches_reference(spark, recorded):
    expected = []
    for group_key in {get_rule_key(rule)[:2] for rule in recorded.backers}:
        variants = {
            rule: models
            for rule, models in recorded.backers.items()
            if get_rule_key(rule)[:2] == group_key
        }
        violations = [get_violating_row_ids(rule, recorded.trips) for rule in variants]
        votes = (len(set.union(*variants.values())), max(map(len, variants.values())))
        unanimous = set.intersection(*violations)
        expected.append(
            (
                *group_key,
                len(variants),
                *votes,
                len(set.union(*violations) - unanimous),
                len(unanimous),
            )
        )
    assert_rows_equal(discovery.rule_agreement(spark, recorded.folder), expected)


def test_discover_rules_matches_reference(spark, recorded):
    candidates = [
        make_rule(kind, name)
        for kind in ("not_null", "unique")
        for name in recorded.schema.names
    ]
    candidates += [
        make_rule("column_order", *pair)
        for pair in permutations(["start_time", "end_time", "received_at"], 2)
    ]
    for name in MEASURES:
        candidates += [
            make_rule("non_negative", name),
            make_rule("monotonic", name, "vehicle_id", "start_time"),
        ]
        values = sorted(
            float(t[name])
            for t in recorded.trips
            if not is_missing(t[name]) and math.isfinite(t[name])
        )
        q1, q3 = (
            values[math.ceil(quantile * len(values)) - 1] for quantile in (0.25, 0.75)
        )
        if q1 < q3:
            candidates.append(
                make_rule(
                    "range",
                    name,
                    lo=math.floor(q1 - 3 * (q3 - q1)),
                    hi=math.ceil(q3 + 3 * (q3 - q1)),
                )
            )
    sources = defaultdict(
        set, {rule: set(models) for rule, models in recorded.backers.items()}
    )
    for rule in candidates:
        n_applicable, n_violations = recorded.counts(rule)
        if n_applicable and 20 * n_violations <= n_applicable:
            sources[rule].add("heuristic")
    expected = [
        (*get_rule_key(r), ",".join(sorted(names)), *recorded.counts(r), "proposed")
        for r, names in sources.items()
    ]
    result_df = discovery.discover_rules(spark, recorded.folder)
    assert_rows_equal(result_df.drop("rule_id"), expected)
    assert len(collect_by_key(result_df, "rule_id")) == len(expected)


def test_discover_dataset_writes_rules_with_proposed_status(spark, small_dir, tmp_path):
    paths = {name: table_path(small_dir, name) for name in ("trips", "model_replies")}
    rules_df = discover_dataset(
        spark,
        paths["trips"],
        str(tmp_path),
        replies_path=paths["model_replies"],
        texts=["rating"],
        row_key="row_id",
    )
    saved = load_rules(spark, str(tmp_path / "proposed_rules.yaml"))
    assert (
        {rule.rule_id for rule in saved}
        == set(collect_by_key(rules_df, "rule_id"))
        >= {"allowed_values(rating)"}
    )
    assert {(rule.status, rule.action) for rule in saved} == {("proposed", "flag")}
    rejected_rows = collect_records(spark.read.parquet(str(tmp_path / "set_aside")))
    assert {row["status"] for row in rejected_rows} == {"invalid", "unreadable"}


def test_replies_are_parsed_strictly_and_never_executed(spark):
    ok = '{"kind": "not_null", "columns": ["x"]}'
    cases = {
        "unreadable": [
            f"[{ok}] done",
            f"[{ok}],[]",
            f"[{ok}]]",
            f"[{ok},]",
            f"[{ok}, 1]",
            "[null]",
            ok,
            "null",
            '"[]"',
        ]
        + ["[{'kind': 'not_null'}]", '[{"lo": NaN}]', "[" * 5000, " "],
        "invalid": [
            "[{}]",
            '[{"kind": "not_null", "columns": "x"}]',
            '[{"kind": "not_null", "columns": [1]}]',
            '[{"Kind": "not_null", "columns": ["x"]}]',
            '[{"kind": "not_null", "columns": ["x` IS NULL OR raise_error(1) --"]}]',
            '[{"kind": "pattern", "columns": ["1"], "pattern": "a"}]',
            *(
                f'[{{"kind": "range", "columns": ["x"], "lo": {lo}, "hi": 9}}]'
                for lo in ('"1"', "true", "[1]", "1e999")
            ),
        ],
        "proposed": [
            f" [{ok}]\n",
            '[{"kind": "not_null", "columns": ["x"], "why": "a", "why": "b"}]',
            '[{"kind": "not_null", "columns": ["x"], "lo": "any", "action": "drop", "status": "accepted"}]',
            *(
                f'[{{"kind": "range", "columns": ["x"], {bounds}}}]'
                for bounds in ('"lo": 1e1', '"lo": 10.0, "hi": null')
            ),
        ],
    }
    flat_cases = [
        (status, response)
        for status, responses in cases.items()
        for response in responses
    ]
    replies = [
        (reply_id, "m", response) for reply_id, (_, response) in enumerate(flat_cases)
    ]
    replies_df = create_local_dataframe(
        spark, replies, "reply_id bigint, model_name string, response string"
    )
    suggestions = Suggestions(
        replies_df.repartition(2), StructType.fromDDL("x int, `1` string")
    )
    assert_rows_equal(
        suggestions.screened().select("reply_id", "status"),
        enumerate(status for status, _ in flat_cases),
    )
    assert suggestions.rules == [
        make_rule("not_null", "x", sources=["m"]),
        make_rule("range", "x", lo=10, sources=["m"]),
    ]


def test_large_invalid_reply_is_isolated_and_all_valid_rules_are_evaluated(spark):
    invalid_rules = [{"kind": f"invented {n}", "columns": ["x"]} for n in range(10_000)]
    invalid_rules += [
        {"kind": "range", "columns": ["x"], "lo": n + 1, "hi": n} for n in range(10_000)
    ]
    valid_rules = [{"kind": "range", "columns": ["x"], "lo": n} for n in range(300)]
    replies = [
        (1, "runaway", json.dumps(invalid_rules)),
        (2, "eager", json.dumps(valid_rules)),
    ]
    df = spark.range(1000).toDF("x")
    replies_df = create_local_dataframe(
        spark, replies, "reply_id int, model_name string, response string"
    )
    suggestions = Suggestions(replies_df, df.schema)
    result_df = suggestions.measured(df).select(
        "reply_id", "position", "status", "n_violations"
    )
    expected = [(1, n + 1, "invalid", None) for n in range(20_000)] + [
        (2, n + 1, "proposed", n) for n in range(300)
    ]
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        measure_agreement(df, suggestions.rules), [("range", "x", 300, 1, 1, 299, 0)]
    )


def test_models_are_called_once_and_failures_are_isolated(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def working_model(prompt: str) -> str:
        with call_log_path.open("a") as log:
            log.write("x")
        return json.dumps([{"kind": "non_negative", "columns": [prompt.split()[1]]}])

    def failing_model(prompt: str) -> str:
        raise TimeoutError

    df = create_local_dataframe(spark, [(1,), (-1,), (None,)], "amount int")
    suggestions_df = suggest_rules_with_models(
        df,
        {"helpful": working_model, "unreachable": failing_model},
        str(tmp_path / "out"),
    )
    result_df = suggestions_df.select(
        "model_name", "column_name", "status", "n_applicable", "n_violations"
    )
    assert_rows_equal(
        result_df,
        [
            ("helpful", "amount", "proposed", 2, 1),
            ("unreachable", "amount", "unreadable", None, None),
        ],
    )
    assert call_log_path.read_text() == "x"
    replies = collect_by_key(
        spark.read.parquet(str(tmp_path / "out/replies")), "model_name"
    )
    assert replies["unreachable"]["error"] == "TimeoutError()"


def test_prompts_can_omit_column_values(spark):
    df = create_local_dataframe(spark, [("confidential",)], "s string")
    assert "confidential" in build_column_prompts(df).first().prompt
    assert (
        "confidential" not in build_column_prompts(df, show_values=False).first().prompt
    )


def test_incremental_refinement_matches_single_batch(spark, tmp_path):
    # Values drift upwards over three years, so the range has to widen repeatedly.
    df = spark.range(9000).selectExpr(
        "date_add(DATE'2024-01-01', int(id DIV 8)) AS day",
        "id / 90 + id * 37 % 101 AS x",
    )
    single_batch_df = refine_stored_ranges(
        df, ["x"], "day", str(tmp_path / "once"), "all"
    )
    store_path = str(tmp_path / "instalments")
    # The batch boundary falls midweek (Wednesday), and the second batch is delivered twice.
    for batch_filter in (
        "day < DATE'2024-06-05'",
        "day >= DATE'2024-06-05'",
        "day >= DATE'2024-06-05'",
    ):
        incremental_df = refine_stored_ranges(
            df.where(batch_filter), ["x"], "day", store_path, delivery=batch_filter
        )
    assert_rows_equal(incremental_df, single_batch_df)
    assert {row["status"] for row in collect_records(incremental_df)} == {
        "kept",
        "proposed",
    }
    (rule,) = load_rules(spark, f"{store_path}/version=2/rules.yaml")
    assert float(rule.hi) == max(row["hi"] for row in collect_records(incremental_df))
    with pytest.raises(ValueError, match="16 rows of 'late' lie before the open week"):
        refine_stored_ranges(
            df.where("day < DATE'2024-01-03'"), ["x"], "day", store_path, "late"
        )


def test_prompts_truncate_column_list_at_name_boundaries(spark):
    names = [f"{letter * 600}_end" for letter in "abcdefgh"]
    for row in collect_records(
        build_column_prompts(
            spark.range(1).selectExpr(*(f"id AS {name}" for name in names))
        )
    ):
        assert len(row["prompt"]) <= 4000 and row["prompt"].endswith(
            "_end, 4 more that are not listed."
        )


def test_discover_text_rules_covers_every_text_column(spark, small_dir):
    rows_by_column = collect_by_key(
        discovery.discover_text_rules(spark, small_dir), "column_name"
    )
    assert set(rows_by_column) == {
        "payment_type",
        "zone_name",
        "note",
        "trip_date",
        "rating",
    }
    assert (
        rows_by_column["trip_date"]["kind"],
        rows_by_column["note"]["proposed"],
    ) == ("pattern", False)
