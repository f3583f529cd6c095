"""Test the distinct-word BPE encoder against tiktoken."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewash.frames import create_local_dataframe
from tablewash.llm import bpe, queries
from tablewash.llm.tokens import (
    SPLIT_PATTERN,
    unpack_token_ids,
    pre_tokenize,
    vocabulary_path,
)
from tablewash.queries.tables import load_table
from tests.helpers import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.llm.digests import pack_token_ids, sha256

_TEXT_FRAGMENTS = ["'s", "'ll", "re", *"'vetM  \n\u00a0\x1f\x857½é!😀\u0301"]


def load_reference_encoder(name: str) -> tuple[dict[bytes, int], tiktoken.Encoding]:
    ranks = bpe.load_ranks(vocabulary_path(f"{name}.tiktoken"))
    return ranks, tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
    )
)
def test_pre_tokenize_matches_split_pattern(texts):
    words, counts = pre_tokenize(pa.array(["cut off", *texts], pa.string())[1:])
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert (words.to_pylist(), counts.tolist()) == (
        sum(matches, []),
        list(map(len, matches)),
    )


@pytest.mark.parametrize(
    ("name", "block_bytes"), [("byte_bpe_50k", 40), ("byte_bpe_multi_50k", 2**23)]
)
def test_edge_case_documents_match_tiktoken_and_round_trip(odd_docs, name, block_bytes):
    ranks, reference_encoder = load_reference_encoder(name)
    encoded_df = bpe.encode_documents(odd_docs, ranks, block_bytes)
    result_df = encoded_df.select(
        "doc_id",
        "n_tokens",
        unpack_token_ids("token_ids").alias("ids"),
        bpe.decode_ids("token_ids", ranks),
    )
    expected = [
        (doc_id, reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        result_df, [(doc_id, len(ids), ids, data) for doc_id, ids, data in expected]
    )


def test_query_hashes_every_document_without_shuffling_positions(spark, small_dir):
    _, reference_encoder = load_reference_encoder("byte_bpe_50k")
    expected = []
    for doc_id, text in collect_rows(
        load_table(spark, small_dir, "documents").select("doc_id", "text")
    ):
        ids = reference_encoder.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(text.encode()))
        )
    result_df = queries.token_round_trip(spark, small_dir)
    assert len(re.findall("Exchange ", get_executed_plan(result_df))) == 2
    assert_rows_equal(result_df, expected)


def test_encodes_each_distinct_word_once_across_blocks(monkeypatch):
    encoded_words = []
    monkeypatch.setattr(
        tiktoken.Encoding,
        "encode_ordinary",
        lambda self, word: encoded_words.append(word) or [0],
    )
    docs = pa.record_batch({"doc_id": range(3), "text": [" a b a", " b c", " c a"]})
    blocks = pa.Table.from_batches(
        bpe._explode_blocks([docs], n_buckets=2, block_bytes=1)
    )
    bucket_rows = [
        row | {"block": i}
        for i, block in enumerate(blocks["parcels"].to_pylist())
        for row in block
    ]
    list(
        bpe._encode_word_buckets(
            pa.Table.from_pylist(bucket_rows).sort_by("bucket").to_batches(), {b"a": 0}
        )
    )
    assert len(blocks) == 3 and sorted(encoded_words) == [" a", " b", " c"]


def test_handles_empty_input_empty_text_and_unknown_ids(spark, no_docs):
    ranks = {bytes([value]): value for value in range(256)}
    assert collect_rows(bpe.encode_documents(no_docs, ranks)) == []
    assert collect_rows(bpe.encode_documents(make_documents(spark, [""]), ranks)) == [
        (0, 0, b"")
    ]
    ids_df = create_local_dataframe(
        spark, [(None,), (pack_token_ids([65, 2**32 - 1]),)], "ids binary"
    )
    assert_rows_equal(
        ids_df.select(bpe.decode_ids("ids", ranks)), [(None,), ("A\ufffd".encode(),)]
    )
