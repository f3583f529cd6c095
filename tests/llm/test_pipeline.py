"""Test each corpus pipeline stage on the previous stage's output. The injected email address is fictional."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tablewash.frames import create_local_dataframe
from tablewash.llm import bpe, settings
from tablewash.llm.identifiers import find_identifiers
from tablewash.llm.tokens import vocabulary_path
from tablewash.queries.tables import load_table
from tablewash.workspace import store
from tests.helpers import collect_by_key, collect_rows


def test_each_stage_handles_target_documents_and_preserves_others(spark, data_dir):
    docs = load_table(spark, data_dir, "documents")
    labels = collect_by_key(load_table(spark, data_dir, "labels"), "doc_id")
    docs_by_id = collect_by_key(docs, "doc_id")
    clean_ids = {
        doc_id
        for doc_id, label in labels.items()
        if label["quality"] and not label["toxic"]
    }
    base_text = max(
        (
            docs_by_id[doc_id]["text"]
            for doc_id in clean_ids
            if docs_by_id[doc_id]["lang"] == "en"
        ),
        key=len,
    )
    injected_texts = {
        -4: f"{base_text[:900]} write to nobody@mail.example",
        -3: base_text.replace(" ", " idiot scum moron loser ", 1),
        -2: base_text.replace(" ", "### "),
        10**6: f"{base_text} indeed",
    }
    docs = docs.union(
        create_local_dataframe(
            spark,
            [(*row, "en", "src0", len(row[1])) for row in injected_texts.items()],
            docs.schema,
        )
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = collect_by_key(docs, "doc_id")
    assert [sorted(injected_texts.keys() & ids) for ids in stage_outputs.values()] == [
        [-4, -2, 10**6],
        [-4, 10**6],
        [-4],
        [-4],
    ]
    assert len(clean_ids & stage_outputs["quality"].keys()) >= 0.98 * len(clean_ids)
    texts = [doc["text"] for doc in stage_outputs["near_duplicates"].values()]
    assert len(set(texts)) == len(texts) > 0.8 * len(stage_outputs["quality"])

    redacted_docs = stage_outputs["personal_data"]
    assert redacted_docs.keys() == stage_outputs[
        "near_duplicates"
    ].keys() and redacted_docs[-4]["text"].endswith("[EMAIL]")
    assert all(
        not any(find_identifiers(doc["text"])) and doc["n_chars"] == len(doc["text"])
        for doc in redacted_docs.values()
    )

    ranks = bpe.load_ranks(vocabulary_path(settings.RANK_FILE))
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    decoded_bytes = dict.fromkeys(redacted_docs, b"")
    for doc_id, _, data in sorted(
        collect_rows(
            packed_df.select("doc_id", "piece", bpe.decode_ids("token_ids", ranks))
        )
    ):
        decoded_bytes[doc_id] += data
    assert all(
        decoded_bytes[doc_id][:-1].decode() == doc["text"]
        for doc_id, doc in redacted_docs.items()
    )


@pytest.mark.parametrize(("table", "n_kept"), [("odd_docs", 10), ("no_docs", 0)])
def test_pipeline_handles_edge_case_and_empty_tables(
    request, spark, tmp_path, table, n_kept
):
    request.getfixturevalue(table).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_local_dataframe(
        spark, [(4, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).where(col("piece") == 0).count()
        == n_kept
    )
