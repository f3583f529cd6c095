"""Tokenizing documents and cutting them into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewash.llm.execution import (
    BATCH_BYTES,
    SLICE_BYTES,
    prepare_workers,
    text_slices,
    sanitize_text,
)
from tablewash.llm.text import (
    get_bytes_and_offsets,
    bytes_to_arrow_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tablewash.llm.tokens import ID_TYPE, pre_tokenize

_REMEMBERED_BYTES = 4 << 20
_BLOCK_BYTES = BATCH_BYTES + SLICE_BYTES
_BYTES_PER_CALL = 1 << 16
_WORDS_AS_ONE = 16
# A byte-level vocabulary spells a visible Latin-1 byte as itself, and the others in order from U+0100 on.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_CHARACTER_OF_BYTE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_SEPARATOR = "\uffff"
_WHOLE_WORD_OPTIONS = (
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each whole ``text``, append ``end_id`` and cut the ids into pieces of at most ``capacity``.

    Only longer documents are cut, and only their first piece may be short. ``tokenizer_path`` names a
    byte-level BPE file of the ``tokenizers`` library; the strings of its special tokens are ordinary text.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``token_ids``. A null or empty text is one piece holding ``end_id``. Every row is cut on its own, also
    where ids are null or rows repeat, and no rows give none. Other columns are ignored whatever their names.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        partial(
            _tokenize_and_split_batches,
            definition=definition,
            capacity=capacity,
            end_id=end_id,
        ),
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
        "piece int, start long, length long, token_ids binary",
    )


class _CachingTokenizer:
    """A tokenizer that remembers the ids of a bounded number of words, as most words of a text are common."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        self._separator_id = model["vocab"][_SEPARATOR] = (
            max(model["vocab"].values()) + 1
        )
        self._tokenizer = Tokenizer.from_str(json.dumps({"model": model}))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Give the ids of all texts, end to end, and the texts' offsets in them."""
        words, n_words = zip(
            *(pre_tokenize(texts[rows]) for rows in text_slices(texts)), strict=True
        )
        if self._words.nbytes > _REMEMBERED_BYTES:
            # The words that were met first are the commonest.
            first = next(text_slices(self._words, _REMEMBERED_BYTES // 4))
            self._words, self._ids = self._words[first], self._ids[first]
        # Words are numbered in order of appearance, so the remembered ones keep their numbers.
        n_known = len(self._words)
        coded = pa.concat_arrays([self._words, *words]).dictionary_encode()
        new = coded.dictionary[n_known:]
        learned = [self._merge(new[rows]) for rows in text_slices(new, _BYTES_PER_CALL)]
        self._words, self._ids = coded.dictionary, pa.concat_arrays(
            [self._ids, *learned]
        )
        data, word_starts = get_bytes_and_offsets(
            self._ids.take(coded.indices[n_known:])
        )
        return (
            data.view(ID_TYPE),
            word_starts[lengths_to_offsets(np.concatenate(n_words))]
            // ID_TYPE.itemsize,
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Give each word's ids.

        Most of the library's time goes into setting a word up. So it gets several as one, each followed by a
        separator that takes part in no merge.
        """
        data, offsets = get_bytes_and_offsets(words)
        spelled = (
            np.insert(_CHARACTER_OF_BYTE[data], offsets[1:], ord(_SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        cuts = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_AS_ONE].tolist(),
            len(spelled),
        ]
        # A batch of one stays on the task's own core.
        encodings = (
            self._tokenizer.encode_batch_fast([spelled[start:end]])[0]
            for start, end in pairwise(cuts)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        ends = np.flatnonzero(ids == self._separator_id)
        return bytes_to_arrow_array(
            np.delete(ids, ends),
            np.append(0, ends - np.arange(len(ends))) * ID_TYPE.itemsize,
        )


_worker_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _BLOCK_BYTES)
    ):
        ids, offsets = _worker_tokenizer(definition).encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        n_ids = np.diff(offsets) + 1
        first_piece = lengths_to_offsets(-(-n_ids // capacity))
        owner = offsets_to_segment_ids(first_piece)
        piece = np.arange(len(owner)) - first_piece[owner]
        end = (n_ids[owner] - 1) % capacity + 1 + piece * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(owner),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "token_ids": bytes_to_arrow_array(
                    ids, lengths_to_offsets(end - start) * ID_TYPE.itemsize
                ),
            }
        )


def _require_byte_level(definition: dict) -> None:
    splitter = definition.get("pre_tokenizer") or {}
    plain_split = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    if (
        definition.get("normalizer")
        or not plain_split
        or splitter.get("add_prefix_space")
    ):
        raise ValueError(
            "expected a byte-level tokenizer without normalizer or prefix space"
        )
    model = definition["model"]
    if "merges" not in model or any(map(model.get, _WHOLE_WORD_OPTIONS)):
        raise ValueError(
            f"expected a BPE model without {', '.join(_WHOLE_WORD_OPTIONS)}"
        )
