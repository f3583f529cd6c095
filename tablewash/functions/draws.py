"""Deterministic hash-based sampling."""

from __future__ import annotations

from tablewash.functions.sql import Sql, literal, quote

DEFAULT_SEED = 42


def hash_to_unit_interval(row_key: str, seed: int = DEFAULT_SEED) -> Sql:
    """Hash each row key to a number in [0, 1): the first 32 bits of the MD5 of ``seed:key``, divided by 2^32.

    Unlike ``rand``, the result for a given seed depends only on the key, so a sample is stable across retries
    and repartitioning and can be reproduced in any other tool.
    """
    digest = f"md5(concat({literal(f'{seed}:')}, CAST({quote(row_key)} AS STRING)))"
    return f"(CAST(conv(left({digest}, 8), 16, 10) AS BIGINT) / {literal(2.0**32)})"
