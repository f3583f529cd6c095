"""Test CSV, Parquet and rule file I/O. The CSV lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructType

from tablewash.frames import create_local_dataframe
from tablewash.jobs.loading import ingest_csv, read_dataset
from tablewash.jobs.profiling import profile_dataset
from tablewash.plans.rules import Rule
from tablewash.sources.csv import CsvRecords, scan_csv
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.parquet import PartitionedTable, export_parquet
from tablewash.sources.rule_store import load_rules, save_rules
from tests.helpers import NAN, assert_rows_equal, collect_rows

_FIELD_STRATEGY = st.text(st.sampled_from('a ,"\\;\r\0é😀\N{BOM}'), max_size=5)


@given(
    st.lists(
        st.tuples(_FIELD_STRATEGY, _FIELD_STRATEGY, _FIELD_STRATEGY, st.booleans()),
        min_size=100,
    )
)
def test_csv_fields_round_trip(spark, input_rows):
    def encode(field: str, always_quote: bool) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if always_quote or set(field) & set(',"')
            else field
        )

    lines = [
        (",".join(encode(field, quoted) for field in fields),)
        for *fields, quoted in input_rows
    ]
    parsed = CsvRecords(
        create_local_dataframe(spark, lines, "line string"),
        StructType.fromDDL("x string, y string, z string"),
    )
    assert_rows_equal(
        parsed.good(),
        [tuple(field or None for field in fields) for *fields, _ in input_rows],
    )


def test_ingest_loads_valid_records_and_quarantines_invalid_records(spark, tmp_path):
    long_text = 'x""' * 100_000
    valid_cases = {
        "1,a": (1, "a"),
        '"2"," b\\"': (2, " b\\"),
        ',""': (None, None),
        f'3,"{long_text}"': (3, 'x"' * 100_000),
    }
    malformed = ["4", "5,a,b", '6,"open', '7,a"b', '8,"a" ', " ", "9;a"]
    (tmp_path / "in.csv").write_bytes(
        "\r\n".join(
            ["\N{BOM}n,s", *valid_cases, "", "n,s", *malformed, "two,a"]
        ).encode()
    )
    csv_format = CsvFormat(StructType.fromDDL("n int, s string"))
    output_dir = str(tmp_path / "out")

    ingested = ingest_csv(spark, str(tmp_path / "in.csv"), csv_format, output_dir)
    assert_rows_equal(ingested.good, valid_cases.values())
    expected_rejects = [(line, "structure", None) for line in malformed] + [
        ("two,a", "type", "n")
    ]
    assert_rows_equal(ingested.quarantined.drop("file"), expected_rejects)
    assert all(
        file.endswith("in.csv") for file, *_ in collect_rows(ingested.quarantined)
    )
    with pytest.raises(FileExistsError):
        ingest_csv(spark, str(tmp_path / "in.csv"), csv_format, output_dir)


def test_csv_schema_is_inferred_when_not_provided(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    csv_text = '"a.b",day\n' + "".join(f"{n},01/02/2024\n" for n in range(30))
    (input_dir / "0.csv").write_text("EXPORT v2\n" + csv_text)
    (input_dir / "1.csv").write_text(csv_text + "oops,\n")
    (input_dir / "2.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    df = read_dataset(spark, str(input_dir), quarantine=str(tmp_path / "bad"))
    assert df.dtypes == [("a.b", "string"), ("day", "date")]
    assert df.count() == 91
    gzip_df = read_dataset(spark, f"{input_dir}/*.gz")
    assert (gzip_df.count(), gzip_df.dtypes[0]) == (30, ("a.b", "bigint"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).select("line"), [("EXPORT v2",)]
    )


@pytest.mark.parametrize("schema", [None, "fare bigint, tip bigint"])
def test_each_file_is_parsed_with_its_own_header(spark, any_size, tmp_path, schema):
    file_contents = [
        *["fare,tip\n10,1\n"] * 6,
        'tip,"fare"\n2,20\n',
        "fare,toll\n30,3\n",
        "fare,tip\n40,4\ntip,fare\n5,50\n",
    ]
    for i, text in enumerate(file_contents):
        (tmp_path / f"{i}.csv").write_text(text)
    csv_format = CsvFormat(schema and StructType.fromDDL(schema))
    df = read_dataset(spark, f"{tmp_path}/*.csv", csv_format, str(tmp_path / "bad"))
    assert_rows_equal(df, [(10, 1)] * 6 + [(20, 2)])
    rejects_df = spark.read.parquet(str(tmp_path / "bad")).select("line", "fault")
    assert_rows_equal(
        rejects_df, [(line, "header") for line in ("fare,toll", "30,3", "40,4", "5,50")]
    )


def test_profile_counts_malformed_records_and_type_inference_is_lossless(
    spark, tmp_path
):
    lines = [
        *(f"{n},{n},{n}.5,{n}" for n in range(96)),
        "007,two,0.12345678901234567,",
        "8,two,1,",
        "cut",
        '"open',
    ]
    (tmp_path / "in.csv").write_text("\n".join(["code,n,x,plain", *lines]))
    profile_df = profile_dataset(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    expected = [
        ("code", "string", 0),
        ("n", "string", 0),
        ("x", "string", 0),
        ("plain", "bigint", 2),
    ]
    assert_rows_equal(
        profile_df.select("column_name", "data_type", "n_missing"), expected
    )
    report = json.loads((tmp_path / "out/unreadable/_report.json").read_text())
    assert (report["n_records"], report["n_good"], report["n_quarantined"]) == (
        100,
        98,
        2,
    )
    assert report["kept_as_text"]["n"] == {"mostly": "bigint", "n_unparsed": 2}


@pytest.mark.parametrize(
    ("delimiter", "encoding"),
    [(";", "utf-8-sig"), ("\t", "utf-16"), ("|", "utf-16-be")],
)
def test_ingest_handles_multiline_fields_and_unclosed_quotes_across_dialects(
    spark, tmp_path, delimiter, encoding
):
    lines = [
        "s,x",
        '"first',
        "",
        "inner,7",
        'last ""ਊ上""",1e3',
        '"lost,2',
        "after,NaN",
        '"",',
        '"two',
        'lines",one',
    ]
    (tmp_path / "in.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines)
        .replace(",", delimiter)
        .encode(encoding)
    )
    csv_format = CsvFormat(
        StructType.fromDDL("x double, s string"),
        delimiter,
        encoding,
        multi_line=True,
        exported=True,
    )
    ingested = ingest_csv(
        spark, str(tmp_path / "in.csv"), csv_format, str(tmp_path / "out")
    )
    assert_rows_equal(
        ingested.good,
        [
            (1e3, f'first\r\n\r\ninner{delimiter}7\r\nlast "ਊ上"'),
            (NAN, "after"),
            (None, ""),
        ],
    )
    expected_rejects = [
        (f'"lost{delimiter}2', "structure"),
        (f'"two\r\nlines"{delimiter}one', "type"),
    ]
    assert_rows_equal(ingested.quarantined.select("line", "fault"), expected_rejects)


@pytest.mark.parametrize(
    ("encoding", "faults"),
    [("latin-1", []), ("utf-8", ["encoding"]), ("ascii", ["encoding"])],
)
def test_undecodable_records_are_quarantined(spark, tmp_path, encoding, faults):
    (tmp_path / "in.csv").write_bytes("plain\ncafé\n".encode("latin-1"))
    csv_format = CsvFormat(
        StructType.fromDDL("s string"), encoding=encoding, header=False
    )
    records = scan_csv(spark, str(tmp_path / "in.csv"), csv_format)
    assert_rows_equal(records.good(), [("plain",), ("café",)][: 2 - len(faults)])
    assert_rows_equal(records.rejects().select("fault"), zip(faults))


def test_duplicate_header_names_are_rejected(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,A\n1,2\n")
    with pytest.raises(ValueError, match="distinct column names"):
        scan_csv(spark, str(tmp_path / "in.csv"))


def test_export_never_overwrites(spark, tmp_path):
    export_parquet(spark.range(2), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_parquet(spark.range(5), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_partition_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), "run", StringType())
    schema = spark.range(1).schema
    assert collect_rows(table.read(schema)) == []
    table.stage(spark.range(100))
    for partition_value in ("007", "a/b: c", "007"):
        table.add(partition_value, spark.range(1))
    assert table.parts() == ["007", "a/b: c"]
    assert_rows_equal(table.read(schema), [(0, "007"), (0, "a/b: c")])


@pytest.mark.parametrize("name", ["rules.yaml", "rules.json"])
def test_rule_files_round_trip(spark, tmp_path, name):
    rules = [
        Rule(
            "a",
            "range",
            ["x"],
            lo=Decimal("0.10"),
            hi=Decimal("1.00000000000000000001"),
            sources=["m"],
            decision_id=4,
        ),
        Rule("b", "range", ["x"], lo=1e-9, hi=10**30, rationale="★ 😀: #1\n\x85 'no'"),
        Rule(
            "null",
            "allowed_values",
            ["010"],
            allowed_values=["no", "~", "", "1e3", "="],
            fill_value="null",
        ),
    ]
    save_rules(spark, rules, str(tmp_path / name))
    assert load_rules(spark, str(tmp_path / name)) == rules
    with pytest.raises(FileExistsError):
        save_rules(spark, rules, str(tmp_path / name))


def test_saved_rule_file_can_be_edited_manually(spark, tmp_path):
    path = tmp_path / "rules.yaml"
    save_rules(spark, [Rule("a", "not_null", ["x"])], str(path))
    path.write_text(
        path.read_text().replace("proposed", "accepted") + "  fill_value: no\n"
    )
    assert load_rules(spark, str(path)) == [
        Rule("a", "not_null", ["x"], status="accepted", fill_value="no")
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("rule_id: a", "list of rules"),
        ("- {rule_id: a, kind: [", "not valid"),
        ("- {rule_id: a, kind: unique}", "lacks the fields"),
        ("- {rule_id: a, kind: unique, column_names: x}", "must be a list"),
        ("- {rule_id: a, kind: [unique], column_names: [x]}", "single value"),
        ("- {rule_id: a, kind: range, column_names: [x], low: 1}", "unknown fields"),
        ("- {rule_id: a, kind: range, column_names: [x], lo: one}", "must be a number"),
        ("- {rule_id: a, kind: unique, column_names: [x]}\n" * 2, "must be distinct"),
    ],
)
def test_invalid_rule_files_are_rejected(spark, tmp_path, text, message):
    (tmp_path / "rules.yaml").write_text(text)
    with pytest.raises(ValueError, match=message):
        load_rules(spark, str(tmp_path / "rules.yaml"))
