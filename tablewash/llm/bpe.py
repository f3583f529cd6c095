"""Byte-level BPE in which every distinct word of a corpus is encoded exactly once.

1. Texts are split into pre-tokens, here called words. Each block of texts is dictionary-encoded into its
   distinct words and one dictionary index per position.
2. The distinct words are hash-partitioned, so that equal words are co-located and encoded once.
3. The token ids are joined back to their blocks and reassembled in document order.

One row per position would shuffle many times the corpus size and skew tasks on hot keys such as "the". Instead,
each word is shuffled once per block, in a compressed payload with the block's other words in that hash bucket.
The positions stay in a bucketed table, which the join reads without a shuffle.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    inline,
    monotonically_increasing_id,
    struct,
)

from tablewash.frames import get_single_row
from tablewash.llm.execution import (
    BATCH_BYTES,
    SLICE_BYTES,
    make_arrow_udf,
    slices_by_size,
    prepare_workers,
    shuffle_partitions,
    text_slices,
    sanitize_text,
)
from tablewash.llm.text import (
    get_bytes_and_offsets,
    bytes_to_arrow_array,
    hash_texts,
    lengths_to_offsets,
)
from tablewash.llm.tokens import ID_TYPE, pre_tokenize
from tablewash.workspace import new_folder

Ranks = Mapping[bytes, int]

# A task caches the distinct words of one bucket, so the bucket count scales with the corpus size.
_TEXT_BYTES_PER_BUCKET = 256 << 20
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a BPE rank file with one base64-encoded token and its id per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    block_bytes: int = BATCH_BYTES + SLICE_BYTES,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each ``text`` in full, without special tokens. Returns ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``round_trip`` adds a ``decoded`` column, equivalent to ``decode_ids`` but without a second Python worker.

    A task processes up to ``block_bytes`` of text at a time, or one longer text. Null and empty texts have no
    tokens. Each input row produces one output row, including null ids and duplicates; empty input returns no
    rows. Ties between pairs are merged leftmost first. Other columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    n_partitions = shuffle_partitions(spark)
    n_bytes = get_single_row(docs.selectExpr("coalesce(sum(octet_length(text)), 0)"))[0]
    n_buckets = max(n_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET)

    exploded = texts.mapInArrow(
        partial(_explode_blocks, n_buckets=n_buckets, block_bytes=block_bytes),
        f"doc_ids array<{id_type}>, n_words binary, word_at binary, bucket_of binary, "
        "parcels array<struct<bucket: int, words: binary>>",
    )
    blocks = _store_bucketed(
        exploded.withColumn("block", monotonically_increasing_id()),
        "block",
        n_partitions,
    )

    payloads = blocks.select("block", inline("parcels")).repartitionById(
        n_partitions, "bucket"
    )
    encoded = payloads.sortWithinPartitions("bucket").mapInArrow(
        partial(_encode_word_buckets, ranks=ranks),
        "block long, bucket int, lengths binary, ids binary",
    )
    ids_by_block = encoded.groupBy("block").agg(
        collect_list(struct("bucket", "lengths", "ids")).alias("replies")
    )
    joined = blocks.drop("parcels").join(ids_by_block.hint("merge"), "block", "left")
    schema = f"doc_id {id_type}, n_tokens long, token_ids binary"
    if not round_trip:
        return joined.mapInArrow(_reassemble_documents, schema)
    decoder = _TokenBytes(ranks)
    return joined.mapInArrow(
        lambda batches: map(decoder.with_decoded, _reassemble_documents(batches)),
        f"{schema}, decoded binary",
    )


def decode_ids(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode a column of token ids to bytes using a map-side join with the token lookup table.

    The table is bounded by the vocabulary size, so every task holds a copy and token order is preserved. Nulls
    propagate, and out-of-vocabulary ids decode to U+FFFD.
    """
    return make_arrow_udf(_TokenBytes(ranks).decode, "binary")(token_ids)


class _TokenBytes:
    """Lookup table of token bytes indexed by token id. The last row is the fallback for unknown ids."""

    def __init__(self, ranks: Ranks) -> None:
        by_id = {rank: token for token, rank in ranks.items()}
        self._rows = pa.array(
            [by_id.get(rank, "\ufffd".encode()) for rank in range(max(by_id) + 2)],
            pa.binary(),
        )

    def decode(self, values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._join(values[rows]) for rows in text_slices(values)] or [values]
        )

    def with_decoded(self, encoded: pa.RecordBatch) -> pa.RecordBatch:
        return encoded.append_column("decoded", self.decode(encoded["token_ids"]))

    def _join(self, values: pa.Array) -> pa.Array:
        ids, offsets = get_bytes_and_offsets(values.fill_null(b""))
        data, token_starts = get_bytes_and_offsets(
            self._rows.take(np.minimum(ids.view(ID_TYPE), len(self._rows) - 1))
        )
        return pc.if_else(
            values.is_valid(),
            bytes_to_arrow_array(data, token_starts[offsets // ID_TYPE.itemsize]),
            None,
        )


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], n_buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts into one row of word indices and distinct words grouped by bucket."""
    for block in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], block_bytes)
    ):
        words, n_words = zip(
            *(pre_tokenize(block["text"][rows]) for rows in text_slices(block["text"])),
            strict=True,
        )
        distinct_words, word_indices = _index_by_frequency(pa.concat_arrays(words))
        bucket_ids = (hash_texts(distinct_words) % np.uint64(n_buckets)).astype(
            np.int32
        )
        words_by_bucket = distinct_words.cast(pa.binary()).take(
            np.argsort(bucket_ids, kind="stable")
        )
        buckets, sizes = np.unique(bucket_ids, return_counts=True)
        serialized = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), words_by_bucket),
            _SEPARATOR,
        )
        compressed = pa.array(
            map(zstandard.ZstdCompressor().compress, serialized.to_pylist()),
            pa.binary(),
        )
        payloads = pa.StructArray.from_arrays(
            [buckets, compressed], ["bucket", "words"]
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "n_words": [_compress_ints(np.concatenate(n_words))],
                "word_at": [_compress_ints(word_indices)],
                "bucket_of": [_compress_ints(bucket_ids)],
                "parcels": pa.ListArray.from_arrays([0, len(payloads)], payloads),
            }
        )


def _index_by_frequency(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, sorted by descending frequency then alphabetically, and each input word's index.

    This order gives the best compression for both arrays.
    """
    encoded = words.dictionary_encode()
    indices = encoded.indices.to_numpy()
    word_counts = pa.table({"n": np.bincount(indices), "word": encoded.dictionary})
    order = pc.sort_indices(
        word_counts, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order).astype(ID_TYPE)[indices]


def _encode_word_buckets(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode each payload's words to token ids, caching results per bucket. Input must be sorted by bucket."""
    tokenizer = tiktoken.Encoding(
        "one word", pat_str=r"(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    )

    def encode(word: bytes) -> bytes:
        return np.array(tokenizer.encode_ordinary(word.decode()), ID_TYPE).tobytes()

    current_bucket, encode_cached = None, None
    for payloads in (
        batch[rows] for batch in batches for rows in text_slices(batch["words"])
    ):
        lengths, ids = [], []
        for bucket, bucket_payloads in groupby(
            payloads.to_pylist(), itemgetter("bucket")
        ):
            if bucket != current_bucket:
                current_bucket = bucket
                encode_cached = cache(encode)
            for payload in bucket_payloads:
                encoded_words = list(
                    map(
                        encode_cached,
                        zstandard.decompress(payload["words"]).split(_SEPARATOR),
                    )
                )
                lengths.append(
                    _compress_ints(
                        np.fromiter(
                            map(len, encoded_words), ID_TYPE, len(encoded_words)
                        )
                    )
                )
                ids.append(
                    _compress_ints(np.frombuffer(b"".join(encoded_words), ID_TYPE))
                )
        yield pa.record_batch(
            {
                "block": payloads["block"],
                "bucket": payloads["bucket"],
                "lengths": lengths,
                "ids": ids,
            }
        )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Restore each block's token ids to the original word order and split them into documents."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        n_words, word_indices, bucket_ids = (
            _decompress_ints(block[name].as_py())
            for name in ("n_words", "word_at", "bucket_of")
        )
        encoded_buckets = sorted(
            block["replies"].as_py() or [], key=itemgetter("bucket")
        )
        lengths, ids = (
            _decompress_ints(*(bucket[name] for bucket in encoded_buckets))
            for name in ("lengths", "ids")
        )
        ids_by_word = bytes_to_arrow_array(ids, lengths_to_offsets(lengths)).take(
            np.argsort(np.argsort(bucket_ids, kind="stable"))
        )
        doc_offsets = lengths_to_offsets(n_words)
        for rows in slices_by_size(n_words, SLICE_BYTES // 4):
            doc_bounds = doc_offsets[rows.start : rows.stop + 1]
            data, word_starts = get_bytes_and_offsets(
                ids_by_word.take(word_indices[doc_bounds[0] : doc_bounds[-1]])
            )
            offsets = word_starts[doc_bounds - doc_bounds[0]]
            columns = [
                block["doc_ids"].values[rows],
                np.diff(offsets) // ID_TYPE.itemsize,
                bytes_to_arrow_array(data, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "token_ids"])


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, grouping their bytes by significance since the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype(ID_TYPE).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(*buffers: bytes) -> np.ndarray:
    """Decompress buffers produced by ``_compress_ints`` and concatenate their integers in order."""
    planes = [
        np.frombuffer(zstandard.decompress(buffer), np.uint8).reshape(4, -1)
        for buffer in buffers
    ]
    return (
        np.hstack([np.empty((4, 0), np.uint8), *planes])
        .T.copy()
        .view(ID_TYPE)
        .reshape(-1)
    )


def _store_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write a DataFrame to the shared workspace and read it back bucketed by ``key``.

    Bucketing metadata requires a catalog table. The table is external, so dropping it immediately keeps the files.
    """
    spark = df.sparkSession
    table_name = f"tablewash_{uuid.uuid4().hex}"
    writer = (
        df.write.format("parquet")
        .option("path", new_folder(spark, "blocks"))
        .option("compression", "none")
    )
    writer.bucketBy(n_buckets, key).saveAsTable(table_name)
    bucketed = spark.table(table_name).select(*df.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
