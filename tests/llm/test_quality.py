"""Tests for the co-trained quality classifier on held-out rows. All low-quality text is synthetic."""

from __future__ import annotations

from random import Random

from tablewash.frames import create_local_dataframe
from tablewash.llm import queries
from tablewash.llm.quality import CoTrainingConfig, drop_low_quality, score_quality
from tablewash.llm.settings import PAGE_METADATA
from tablewash.queries.tables import load_table
from tests.helpers import (
    assert_rows_equal,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    scores_by_id = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert len(scores_by_id) == load_table(spark, data_dir, "documents").count()
    labels = collect_rows(load_table(spark, data_dir, "labels"))
    correct = [
        scores_by_id[doc_id]["predicted"] == quality
        for doc_id, quality, _ in labels
        if scores_by_id[doc_id]["held_out"]
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_co_training_generalizes_to_unlabelled_categories(spark):
    # Only the first two categories are labelled. The content view flags the new source, and the metadata view the new spam style.
    rng = Random(4)
    categories = [
        (lambda text: text, "library"),
        (lambda text: text.replace(" ", "$$$ "), "old farm"),
        (lambda text: text.replace(" ", "$$$ "), "new farm"),
        (str.upper, "old farm"),
    ]
    rows = [
        (
            doc_id,
            categories[doc_id % 4][0](generate_text(rng, 60)),
            categories[doc_id % 4][1],
        )
        for doc_id in range(800)
    ]
    rows.append((-1, generate_text(rng, 60).upper(), "new farm"))
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string, s string")
    labels_df = create_local_dataframe(
        spark,
        [(n, 1 - n % 4) for n in range(400) if n % 4 < 2],
        "doc_id long, label int",
    )

    def score_unseen_category(n_exchanges: int) -> dict:
        return collect_by_key(
            score_quality(
                docs_df.coalesce(2),
                labels_df,
                ["s"],
                CoTrainingConfig(n_exchanges=n_exchanges),
            ),
            "doc_id",
        )[-1]

    before = score_unseen_category(0)
    after = score_unseen_category(2)
    assert before["predicted"] == 1 and after["predicted"] == 0
    assert (
        after["content_score"] < 0.2 < before["content_score"]
        and after["metadata_score"] < 0.2
    )

    duplicate_id_df = docs_df.coalesce(2).union(
        create_local_dataframe(spark, [(401, rows[0][1], "library")], docs_df.schema)
    )
    filtered_df = drop_low_quality(
        duplicate_id_df, labels_df, ["s"], CoTrainingConfig(n_exchanges=1)
    )
    assert_rows_equal(filtered_df.groupBy("s").count(), [("library", 201)])


def test_handles_edge_case_documents_and_labels(odd_docs, no_docs, odd_labels):
    config = CoTrainingConfig(n_exchanges=1)
    scored_rows = collect_records(
        score_quality(odd_docs, odd_labels, [*PAGE_METADATA, "a.b"], config)
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 < row["score"] < 1 for row in scored_rows
    )
    assert_rows_equal(
        drop_low_quality(odd_docs, odd_labels.limit(0), [], config), odd_docs
    )
    assert collect_rows(score_quality(no_docs, odd_labels, PAGE_METADATA, config)) == []
