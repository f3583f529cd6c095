"""Pure Python reference implementations of the digests that the queries return."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Sequence


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
