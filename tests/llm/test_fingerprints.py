"""Test collision rates of weighted fingerprints against the exact generalised Jaccard similarity."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tablewash.frames import create_local_dataframe
from tablewash.llm.fingerprints import estimate_jaccard, with_fingerprints
from tests.helpers import get_executed_plan, collect_records, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text


def generalised_jaccard(left: str, right: str) -> float:
    a, b = (
        Counter({w: 1 + math.log(n) for w, n in Counter(text.lower().split()).items()})
        for text in (left, right)
    )
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard(spark):
    rng = Random(2)
    shared_prefix = generate_text(rng, 300)
    pairs = [
        ("a b c", "a " * 50 + "b c"),
        ("a " * 9 + "b", "a " * 3 + "b " * 20),
        ("Word WORD word other", "word word word"),
        (
            shared_prefix + generate_text(rng, 100),
            shared_prefix + generate_text(rng, 40),
        ),
        ("nothing alike", "wholly different"),
        ("some words", ""),
    ]
    fingerprints_df = with_fingerprints(
        create_local_dataframe(spark, pairs, "x string, y string"),
        {"a": "x", "b": "y"},
        n_samples=4000,
    )
    for left, right, estimate in collect_rows(
        fingerprints_df.select("x", "y", estimate_jaccard(col("a"), col("b")))
    ):
        assert estimate == pytest.approx(generalised_jaccard(left, right), abs=0.025)


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [generate_text(Random(seed), 80) for seed in range(30)]
    fingerprints_df = with_fingerprints(make_documents(spark, texts), {"print": "text"})
    single_doc_df = with_fingerprints(
        make_documents(spark, texts[7:8]), {"print": "text"}
    )
    assert "Exchange" not in get_executed_plan(fingerprints_df)
    assert (
        dict(collect_rows(fingerprints_df.select("text", "print")))[texts[7]]
        == collect_records(single_doc_df)[0]["print"]
    )


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    result_df = with_fingerprints(odd_docs, {"fingerprint": "text"})
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    rows = collect_rows(result_df.select("text", "fingerprint"))
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert all(
        any(fingerprint) == bool(text and text.strip()) for text, fingerprint in rows
    )
    assert collect_records(with_fingerprints(no_docs, {"fingerprint": "text"})) == []
