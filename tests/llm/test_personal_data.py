"""Test the PII patterns and the skip-chain CRF. All names, addresses and numbers are fictional."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewash.llm import queries
from tablewash.llm.identifiers import Span, find_identifiers
from tablewash.llm.personal_data import find_personal_data, fit_tagger, redact
from tablewash.llm.skip_chain import N_LABELS, Graph, SkipChainModel
from tablewash.llm.text import Characters
from tablewash.queries.tables import load_table
from tests.helpers import (
    assert_rows_equal,
    collect_by_key,
    get_executed_plan,
    collect_rows,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.llm.digests import sha256

_TEXT_FRAGMENTS = [
    *"a@._+- (é0",
    "b.c",
    "1.2",
    "256",
    "0007",
    "4111111111111111",
    "+44 20",
    "79460000",
]
_FILLER = " and so the long day went on with little to say," * 20


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(candidate: str) -> list[int]:
        return [int(char) for char in reversed(candidate) if char.isdigit()]

    def is_valid_card(candidate: str) -> bool:
        doubled = [
            2 * digit - 9 * (digit > 4)
            for digit in get_reversed_digits(candidate)[1::2]
        ]
        return (
            13 <= len(get_reversed_digits(candidate)) <= 19
            and sum(get_reversed_digits(candidate)[::2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(get_reversed_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark, small_dir) -> SkipChainModel:
    return fit_tagger(load_table(spark, small_dir, "documents"))


def redact_texts(spark, model: SkipChainModel, texts) -> list[str]:
    return [
        text
        for _, text in sorted(
            collect_rows(
                make_documents(spark, texts).select(
                    "doc_id", redact(col("text"), model)
                )
            )
        )
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS)))
def test_linear_time_patterns_match_reference(fragments):
    assert list(find_identifiers("".join(fragments))) == reference_pii_spans(
        "".join(fragments)
    )


def test_query_reports_every_pattern_match_and_no_spans_for_other_documents(
    spark, data_dir
):
    result_df = queries.personal_data_spans(spark, data_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    rows_by_id = collect_by_key(result_df, "doc_id")
    for doc_id, text in collect_rows(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        row = rows_by_id[doc_id]
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        assert row["base_sha256"] == sha256(",".join(expected_spans).encode())
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            expected_spans
        )
        assert set(expected_spans) <= set(row["spans"].split(",")) and (
            expected_spans or not row["spans"]
        )


def test_evidence_propagates_to_distant_mentions(spark, model):
    cases = {
        "we saw Dr. Quillfeather{0} then Quillfeather left": "we saw Dr. [NAME]{0} then [NAME] left",
        "we saw a Quillfeather{0} then Quillfeather left": None,
        "ask Ilsa Vantongeren{0} at ilsa.vantongeren@mail.example": "ask [NAME]{0} at [EMAIL]",
        "call +1 (202) 555-0143{0} or 555-0143 at night": "call [PHONE]{0} or [PHONE] at night",
        "the part 555-0143{0} is sold out": None,
        "since 2031-04-17 it costs 129.50 and comes as Version 2.0.": None,
        "my phone: 202 555 0143 is new": "my phone: [PHONE] is new",
        "write to info@harbour.example{0} near the Harbour wall": "write to [EMAIL]{0} near the Harbour wall",
    }
    expected = [
        (redacted or original).format(_FILLER) for original, redacted in cases.items()
    ]
    assert (
        redact_texts(spark, model, [text.format(_FILLER) for text in cases]) == expected
    )


@pytest.mark.parametrize("n_mentions", [60, 2000])
def test_single_cue_redacts_all_earlier_and_later_mentions(spark, model, n_mentions):
    cases = {
        ("Dr. Vega", "Vega"): ("Dr. [NAME]", "[NAME]"),
        ("ana.vega@example.org", "Vega"): ("[EMAIL]", "[NAME]"),
        ("+1 (202) 555-0143", "555-0143"): ("[PHONE]", "[PHONE]"),
        ("a Vega", "Vega"): ("a Vega", "Vega"),
    }

    def build_texts(cue: str, mention: str) -> list[str]:
        repeated_mentions = f" and then {mention} came up again," * n_mentions
        return [
            f"we saw {cue}{repeated_mentions}",
            f"{repeated_mentions} we saw {cue} there",
        ]

    actual = redact_texts(
        spark, model, [text for case in cases for text in build_texts(*case)]
    )
    expected = [text for case in cases.values() for text in build_texts(*case)]
    assert [text.count("[") for text in actual] == [
        text.count("[") for text in expected
    ]
    assert actual == expected


def test_links_short_and_similar_words_but_not_coincidental_matches(spark, model):
    cases = {
        "we saw Dr. Li{0} then Li left": "we saw Dr. [NAME]{0} then [NAME] left",
        "we saw Dr. Vega{0} then vega left": "we saw Dr. [NAME]{0} then [NAME] left",
        "we saw Dr. Vega{0} then Vegas dog left": "we saw Dr. [NAME]{0} then [NAME] dog left",
        "we saw Dr. Véga{0} then VEGA left": "we saw Dr. [NAME]{0} then [NAME] left",
        "call +33 6 12 34 56 78{0} or 06 12 34 56 78 at night": "call [PHONE]{0} or [PHONE] at night",
        "call +33 6 12 34 56 78{0} or 6 12 34 56 78 at night": "call [PHONE]{0} or [PHONE] at night",
        "call +33 6 12 34 56 78{0} for 12 eggs by 2031-04-12": "call [PHONE]{0} for 12 eggs by 2031-04-12",
        "from no.reply@mail.example{0} came no reply": "from [EMAIL]{0} came no reply",
        "we saw a Li and a Vega{0} then Li and vega left for Vegas": None,
    }
    expected = [
        (redacted or original).format(_FILLER) for original, redacted in cases.items()
    ]
    assert (
        redact_texts(spark, model, [text.format(_FILLER) for text in cases]) == expected
    )


def test_belief_propagation_converges_on_long_chain(model):
    same_label_weights = np.float32([12 * np.eye(N_LABELS)] * 3)
    text = " ".join(f"Word{i}" for i in range(80))
    graph = Graph(Characters(pa.array([text])), [(0, Span("name", 0, 5))])
    marginals = SkipChainModel(
        np.zeros_like(model.node_weights), same_label_weights
    ).marginals(graph)[0]
    assert marginals[graph.clamped[0]].min() > 0.99


@pytest.mark.parametrize("seed", range(5))
def test_loopy_belief_propagation_converges_independently_of_batch(model, seed):
    rng = np.random.default_rng(seed)
    weight_scales = ((model.node_weights, 0.3), (model.edge_weights, 4))
    crf = SkipChainModel(
        *(
            np.float32(rng.normal(0, scale, weights.shape))
            for weights, scale in weight_scales
        )
    )
    texts = [
        "Abc Def and Abc Def",
        " ".join(rng.choice(["Abc", "Def,", "Ghi", "Jkl"], 200)),
    ]
    unbatched, batched = (
        crf.marginals(Graph(Characters(pa.array(batch)), []))[0]
        for batch in (texts[:1], texts)
    )
    assert np.isfinite(batched).all() and batched[:, :4] == pytest.approx(
        unbatched, abs=1e-4
    )


def test_misses_distant_mention_without_skip_edges(spark, model):
    linear_chain_model = replace(
        model, edge_weights=model.edge_weights * np.float32([1, 1, 0])[:, None, None]
    )
    (text,) = redact_texts(
        spark,
        linear_chain_model,
        [f"we saw Dr. Quillfeather{_FILLER} then Quillfeather left"],
    )
    assert text.startswith("we saw Dr. [NAME]") and text.endswith("Quillfeather left")


@pytest.mark.parametrize(
    ("text", "tolerance"), [("Abc Def, Ghi Jkl", 1e-4), ("Abc Def and Abc Def", 0.02)]
)
def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph(
    model, text, tolerance
):
    rng = np.random.default_rng(0)
    random_weights = (
        np.float32(rng.normal(0, 0.5, weights.shape))
        for weights in (model.node_weights, model.edge_weights)
    )
    crf = SkipChainModel(*random_weights)
    graph = Graph(Characters(pa.array([text])), [])
    exact = np.zeros((N_LABELS, 4))
    for labels in map(np.array, product(range(N_LABELS), repeat=4)):
        edge_score = sum(
            crf.edge_weights[kind, labels[a], labels[b]].sum()
            for kind, (a, b) in graph.edges.items()
        )
        exact[labels, range(4)] += np.exp(
            crf.node_weights[labels, graph.features].sum() + edge_score
        )
    assert crf.marginals(graph)[0] == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_redaction_handles_long_texts_overlapping_spans_and_nulls(spark, model):
    repeated_chars = "a" * 300_000 + "@ " + "1" * 300_000
    texts = [
        f"{LONG_TEXT} 😀 z@b.example",
        repeated_chars,
        "at 10.0.0.1@host.example now",
        None,
    ]
    assert redact_texts(spark, model, texts) == [
        f"{LONG_TEXT} 😀 [EMAIL]",
        repeated_chars,
        "at [EMAIL] now",
        None,
    ]


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    assert_rows_equal(
        find_personal_data(odd_docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert collect_rows(find_personal_data(no_docs)) == []
