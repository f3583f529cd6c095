"""Test sequence packing against the tokenizers library and a reference best-fit decreasing implementation."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewash.llm import queries
from tablewash.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_slots,
)
from tablewash.llm.pieces import _tokenize_and_split_batches, tokenize_into_pieces
from tablewash.llm.tokens import vocabulary_path
from tablewash.queries.tables import load_table
from tests.helpers import assert_rows_equal, collect_records, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.llm.digests import pack_token_ids

TOKENIZER = "byte_bpe_50k.json"


def reference_chunks(docs, capacity: int):
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, pack_token_ids(
                ids[start:end]
            )


def reference_best_fit(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def get_contiguous_fill_lengths(df) -> list[int]:
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(df.select("sequence_id", "offset", "length"))
    ):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    return sorted(fill_lengths.values())


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    runs, n_sequences = plan_slots(Counter(lengths), 20)
    fill_lengths = [0] * n_sequences
    for run in runs:
        for slot in range(run.end_rank - run.first_rank):
            fill_lengths[run.first_sequence + slot // run.per_sequence] += run.length
    assert sorted(fill_lengths) == reference_best_fit(lengths, 20)


def test_query_packs_every_chunk(spark, small_dir):
    packed_df = queries.packed_sequences(spark, small_dir)
    expected = list(
        reference_chunks(
            collect_rows(
                load_table(spark, small_dir, "documents").select("doc_id", "text")
            ),
            1024,
        )
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk, zlib.crc32(ids)) for *chunk, ids in expected],
    )
    assert get_contiguous_fill_lengths(packed_df) == reference_best_fit(
        [chunk[3] for chunk in expected], 1024
    )


def test_packs_edge_case_documents_without_losing_tokens(odd_docs, no_docs):
    packed_df = pack_documents(odd_docs, vocabulary_path(TOKENIZER), 64, 2)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_chunks(EDGE_CASE_ROWS, 64)
    )
    assert get_contiguous_fill_lengths(packed_df)[-1] == 64
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["token_ids"])
        for row in collect_records(packed_df)
    )
    assert (
        collect_rows(pack_documents(no_docs, vocabulary_path(TOKENIZER), 64, 2)) == []
    )


def test_packs_chunks_with_skewed_lengths(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7, 3) AS length", "id AS rank", "1 AS row", "2 AS offset"
    )
    packed_df = pack_pieces(chunks_df, 13)
    assert (
        get_contiguous_fill_lengths(packed_df) == [13] * 10_000
        and packed_df.select("rank").distinct().count() == 30_000
    )


def test_rejects_invalid_lengths_and_non_byte_level_tokenizer(spark, no_docs):
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(spark.range(5).toDF("length"), 3)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(no_docs, vocabulary_path("word_bpe_49k.json"), 64, 2)


def test_token_ids_match_reference_for_unicode_with_cache_eviction(monkeypatch):
    monkeypatch.setattr("tablewash.llm.pieces._REMEMBERED_BYTES", 400)
    rng = Random(1)
    alphabet = [
        chr(code_point)
        for code_point in (
            *range(0x800),
            *range(0x800, 0xD800, 97),
            *range(0xE000, 0x110000, 2999),
        )
    ]
    docs = [
        (doc_id, f"{generate_text(rng, 80)} {' '.join(alphabet[doc_id::20])}")
        for doc_id in range(20)
    ]
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]}) for doc_id, text in docs
    ]
    tokenizer_json = Path(vocabulary_path(TOKENIZER)).read_text(encoding="utf-8")
    records = pa.Table.from_batches(
        _tokenize_and_split_batches(batches, tokenizer_json, capacity=64, end_id=2)
    ).to_pylist()
    assert [tuple(row.values()) for row in records] == list(reference_chunks(docs, 64))


def test_rejects_tokenizer_with_end_of_word_suffix(no_docs, tmp_path):
    tokenizer_config = json.loads(
        Path(vocabulary_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["end_of_word_suffix"] = "</w>"
    (tmp_path / "suffixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        tokenize_into_pieces(no_docs, str(tmp_path / "suffixed.json"), 8, 2)
