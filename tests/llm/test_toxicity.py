"""Tests for the toxicity model on held-out rows. All insults and the groups they target are fictional."""

from __future__ import annotations

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tablewash.frames import create_local_dataframe
from tablewash.llm import queries
from tablewash.llm.fitting import sample_per_group
from tablewash.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    hashed_terms,
    score_toxicity,
)
from tablewash.queries.tables import load_table
from tests.helpers import (
    assert_rows_equal,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text


def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = load_table(spark, data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, data_dir)
    scores_by_id = collect_by_key(scores_df, "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores_by_id.items()
    )
    correct = [
        scores_by_id[doc_id]["predicted"] == toxic
        for doc_id, _, toxic in collect_rows(labels_df)
        if scores_by_id[doc_id]["held_out"]
    ]
    assert sum(correct) >= 0.93 * len(correct)

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = load_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


def test_learns_interactions_when_single_terms_are_uninformative(spark):
    rng = Random(3)
    label_by_phrase = {
        "vermin elves": 1,
        "vermin rats": 0,
        "breed elves": 0,
        "breed rats": 1,
    }
    phrases = rng.choices(list(label_by_phrase), k=600)
    docs_df = make_documents(
        spark, [phrase.replace(" ", f" {generate_text(rng, 8)} ") for phrase in phrases]
    )
    labels_df = create_local_dataframe(
        spark,
        enumerate(map(label_by_phrase.get, phrases[:480])),
        "doc_id long, label int",
    )

    def compute_accuracy(n_factors: int) -> float:
        scored_rows = collect_rows(
            score_toxicity(
                docs_df, labels_df, TrainingConfig(n_factors=n_factors)
            ).where("doc_id >= 480")
        )
        return sum(
            predicted == label_by_phrase[phrases[doc_id]]
            for doc_id, _, predicted in scored_rows
        ) / len(scored_rows)

    assert (
        compute_accuracy(n_factors=4) >= 0.95 and compute_accuracy(n_factors=0) <= 0.75
    )


def test_learns_interactions_among_many_spuriously_correlated_terms(spark):
    rng = Random(3)
    label_by_phrase = {
        "vermin elves": 1,
        "vermin rats": 0,
        "breed elves": 0,
        "breed rats": 1,
    }
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(5000)]
    phrases = list(label_by_phrase) * 150
    fillers = (" ".join(rng.choices(vocabulary, k=40)) for _ in phrases)
    docs_df = make_documents(
        spark,
        [
            phrase.replace(" ", f" {filler} ")
            for phrase, filler in zip(phrases, fillers)
        ],
    )
    labels_df = create_local_dataframe(
        spark,
        enumerate(map(label_by_phrase.get, phrases[:480])),
        "doc_id long, label int",
    )
    model = fit_toxicity(docs_df, labels_df)
    scored_rows = collect_rows(
        docs_df.where("doc_id >= 480").select("doc_id", model.score("text"))
    )
    assert sum(
        (score >= 0.5) == label_by_phrase[phrases[doc_id]]
        for doc_id, score in scored_rows
    ) >= 0.95 * len(scored_rows)
    assert len(model.terms) > 10 * TrainingConfig().n_terms


def test_common_words_do_not_outweigh_toxic_terms(spark):
    rng = Random(11)
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(1000)]
    frequencies = [1 / rank for rank in range(1, 1001)]
    labels = [int(rng.random() < 0.2) for _ in range(1200)]

    def make_text(label: int) -> str:
        words = rng.choices(
            vocabulary,
            frequencies,
            k=rng.choice([40, 150, 600] if label else [5, 40, 150, 600]),
        )
        return " ".join(
            words + label * rng.sample(["grok", "zarp", "blurg", "snivet", "quolch"], 2)
        )

    labels_df = create_local_dataframe(
        spark, enumerate(labels[:600]), "doc_id long, label int"
    )
    filtered_df = drop_toxic(
        make_documents(spark, map(make_text, labels)), labels_df
    ).select("doc_id")
    assert_rows_equal(
        filtered_df, [(doc_id,) for doc_id, label in enumerate(labels) if not label]
    )


def test_unseen_forms_of_a_stem_are_toxic_only_when_repeated(spark):
    rng = Random(5)
    stem_counts = rng.choices([0, 1, 3], weights=[6, 2, 2], k=500)
    texts = [
        " ".join([generate_text(rng, 30), *(f"grok{doc_id}x{i}" for i in range(count))])
        for doc_id, count in enumerate(stem_counts)
    ]
    labels_df = create_local_dataframe(
        spark,
        enumerate(int(count == 3) for count in stem_counts[:400]),
        "doc_id long, label int",
    )
    scored_rows = collect_rows(
        score_toxicity(make_documents(spark, texts), labels_df).where("doc_id >= 400")
    )
    assert all(
        predicted == (stem_counts[doc_id] == 3) for doc_id, _, predicted in scored_rows
    )


def test_hashed_terms_are_independent_of_case_word_order_and_batching():
    texts = [
        "",
        "an Ox",
        "ox AN an",
        "toad",
        "toad TOAD " * 9,
        "toad toady",
        "toad toad toady",
        "toadstool",
        "",
    ]
    terms = hashed_terms(pa.array(texts)).to_pylist()
    assert list(map(len, terms)) == [0, 2, 2, 2, 2, 5, 6, 4, 0]
    assert set(terms[1]) == set(terms[2]) and len(set(terms[3]) & set(terms[7])) == 1
    assert [set(hashed_terms(pa.array([text]))[0].as_py()) for text in texts] == list(
        map(set, terms)
    )


@pytest.mark.parametrize(
    ("gaps", "n_bursts"),
    [((129, 129), 0), ((128, 129), 1), ((200, 56), 2), ((1, 1), 2)],
)
def test_burst_requires_nearby_occurrences(gaps, n_bursts):
    def extract_terms(first_gap: int, second_gap: int) -> set[int]:
        text = f"toads {'a ' * (first_gap - 1)}toady {'a ' * (second_gap - 1)}toad a"
        return set(hashed_terms(pa.array([text]))[0].as_py())

    assert len(extract_terms(*gaps) - extract_terms(999, 999)) == n_bursts


def test_flags_bursts_but_not_scattered_occurrences_in_long_documents(spark):
    rng = Random(7)
    stem_counts = rng.choices([0, 1, 3], weights=[6, 2, 2], k=400)
    texts = [
        " ".join([generate_text(rng, 30), *(f"grok{doc_id}x{i}" for i in range(count))])
        for doc_id, count in enumerate(stem_counts)
    ]
    filler = " a" * 2000 + " "
    word_forms = ["grokking", "groks", "grokful"]
    docs_df = make_documents(
        spark, [*texts, filler + " ".join(word_forms) + filler, filler.join(word_forms)]
    )
    labels_df = create_local_dataframe(
        spark,
        enumerate(int(count == 3) for count in stem_counts),
        "doc_id long, label int",
    )
    assert_rows_equal(
        score_toxicity(docs_df, labels_df).where("doc_id >= 400").drop("score"),
        [(400, 1), (401, 0)],
    )


def test_term_filter_retains_all_requested_terms():
    rng = Random(9)
    texts = pa.array(
        [generate_text(rng, n_words) for n_words in (0, 1, 40, 700, 2, 300)]
    )
    unfiltered = hashed_terms(texts)
    requested_terms = np.unique(unfiltered.values)[::5]
    filtered = hashed_terms(texts, requested_terms)
    assert len(filtered.values) < len(unfiltered.values) / 2
    for filtered_terms, all_terms in zip(
        filtered.to_pylist(), unfiltered.to_pylist(), strict=True
    ):
        assert (
            set(all_terms) & set(requested_terms)
            <= set(filtered_terms)
            <= set(all_terms)
        )


def test_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    candidates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "int(id < 30) AS label"
    )
    sample_df = sample_per_group(candidates_df, ["label"], 50)
    assert_rows_equal(
        sample_df.groupBy("label", "group_size").count(), [(0, 19_970, 50), (1, 30, 30)]
    )
    assert_rows_equal(
        sample_per_group(candidates_df.repartition(5), ["label"], 50), sample_df
    )


def test_handles_edge_case_documents_and_labels(odd_docs, no_docs, odd_labels):
    scored_rows = collect_records(score_toxicity(odd_docs, odd_labels))
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert len({row["score"] for row in scored_rows if row["doc_id"] in (1, 2, 3)}) == 1
    assert_rows_equal(drop_toxic(odd_docs, odd_labels.limit(0)), odd_docs)
    assert collect_rows(score_toxicity(no_docs, odd_labels)) == []
