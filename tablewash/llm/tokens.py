"""Token id storage format and pre-tokenization for byte-level BPE.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the layout that training data
loaders memory-map. Use ``unpack_token_ids`` to convert the column to a Spark array.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablewash.llm.execution import make_arrow_udf
from tablewash.llm.text import (
    DIGIT,
    LETTER,
    OTHER,
    SPACE,
    Characters,
    get_bytes_and_offsets,
)

ID_TYPE = np.dtype("<u4")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Maps each character kind to its class in SPLIT_PATTERN: combining marks are not letters, and case is ignored.
_PATTERN_CLASS = np.array([OTHER, SPACE, OTHER, DIGIT, LETTER, LETTER], np.uint8)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Convert a binary column of token ids to ``array<int>``. Nulls become empty arrays."""

    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(values.fill_null(b""))
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))

    return make_arrow_udf(unpack, "array<int>")(token_ids)


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches in order, along with the match count for each text.

    The matches cover the entire text, so only their start positions are needed. Finding them takes a few
    vectorised passes, whereas a regex engine would allocate a Python string per match.
    """
    characters = Characters(texts)
    code_points = characters.points
    classes = _PATTERN_CLASS.take(characters.kinds)
    is_boundary = characters.borders()
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # The last character of a whitespace run prefixes the next match if it is a space; otherwise it is its own match.
    is_last_whitespace = (classes[:-1] == SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    positions = np.flatnonzero(is_start)
    return characters.between(positions), np.diff(
        np.searchsorted(positions, characters.offsets)
    )
