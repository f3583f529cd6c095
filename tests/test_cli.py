"""End-to-end CLI tests, from rule discovery to rollback."""

from __future__ import annotations

import pytest

from tablewash import cli
from tests.helpers import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_discover_accept_clean_and_roll_back(spark, run, tmp_path, capsys):
    source_rows = [(i, -5 if i == 7 else i % 9) for i in range(100)]
    input_path = tmp_path / "in.csv"
    input_path.write_text("id,n\n" + "".join(f"{i},{n}\n" for i, n in source_rows))
    assert run("profile", input_path, tmp_path / "profile") == 0
    assert run("discover", input_path, tmp_path / "found", "--measures", "n") == 0
    assert run("propose", input_path, tmp_path / "repairs", "--measures", "n") == 0

    decisions_path = tmp_path / "decisions.csv"
    decisions_path.write_text(
        "decision_id,rule_id,decision,decided_at\n1,non_negative(n),accept,2024-01-01\n"
    )
    assert (
        run(
            "decide",
            tmp_path / "repairs/proposed_rules.yaml",
            tmp_path / "decided",
            "--decisions",
            decisions_path,
        )
        == 0
    )
    rules_path = tmp_path / "decided/accepted_rules.yaml"
    options = ("--rules", rules_path, "--row-key", "id")
    assert run("validate", input_path, tmp_path / "report", *options) == 0
    assert run("preview", input_path, *options) == 0
    assert "n_after" in capsys.readouterr().out

    assert run("clean", input_path, tmp_path / "out", *options) == 0
    run_dir = capsys.readouterr().out.splitlines()[0].removeprefix("run folder: ")
    assert_rows_equal(
        spark.read.parquet(f"{run_dir}/clean").select("id", "n"),
        [(i, abs(n)) for i, n in source_rows],
    )
    assert run("rollback", run_dir, tmp_path / "back") == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "back")).drop("restored"), source_rows
    )


def test_invalid_arguments_exit_with_error_message(run, tmp_path, capsys):
    (tmp_path / "taken").write_text("x")
    assert run("profile", tmp_path / "absent", tmp_path / "out") == 1
    assert (
        run("ingest", tmp_path / "taken", tmp_path / "out", "--schema", "a nonsense(")
        == 1
    )
    assert run("profile", tmp_path / "taken", tmp_path) == 1
    assert "already holds data" in capsys.readouterr().err


def test_explicit_csv_schema_applies_to_templates_and_quarantine(spark, run, tmp_path):
    # Synthetic ledger entries; the last line is deliberately truncated.
    input_path = tmp_path / "in.csv"
    input_path.write_text("code,net,tax,gross\n007,0.10,0.20,0.30\n008,1,1,3\n009,1\n")
    schema_args = (
        "--schema",
        "code string, net decimal(9,2), tax decimal(9,2), gross decimal(9,2)",
    )
    binding_path = tmp_path / "binding.yaml"
    rules_path = tmp_path / "rules.yaml"
    binding_path.write_text("roles: {entry: code, net: net, tax: tax, gross: gross}")
    rules_path.write_text(
        "- {rule_id: total, kind: sum, column_names: [gross, net, tax], status: accepted}"
    )

    assert (
        run(
            "template",
            input_path,
            tmp_path / "checked",
            "--template",
            "financial",
            "--binding",
            binding_path,
            *schema_args,
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "checked/report")).where("n_violations > 0"),
        [("adds_up", 2, 2, 1)],
    )
    assert (
        run(
            "quarantine",
            input_path,
            tmp_path / "split",
            "--rules",
            rules_path,
            *schema_args,
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "split/passing")).select("code"), [("007",)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "split/unreadable")).select("line"),
        [("009,1",)],
    )
    assert run("ingest", input_path, tmp_path / "loaded", *schema_args) == 0
