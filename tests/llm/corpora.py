"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import create_local_dataframe

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "ün", "po", "vi", "dha", "yo")


def generate_text(rng: Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


LONG_TEXT = generate_text(Random(0), 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b"),
    (4, "Twice the same row, with a few more words in it"),
    (4, "Twice the same row, with a few more words in it"),
    (5, "One id"),
    (5, "for two different texts"),
    (6, "It's <|endoftext|> ünï 😀 \0 ١٢٣ e\u0301\r\n\u00a0 end  "),
    (7, LONG_TEXT),
    (8, "x" * 20_000),
    (None, "No id at all"),
    (None, None),
    (-(2**63), "smallest id"),
    (2**63 - 1, "largest id"),
]
CONFLICTING_COLUMN_NAMES = (
    "label",
    "score",
    "predicted",
    "key",
    "row",
    "fingerprint",
    "leader",
    "leads",
    "views",
    "content",
    "spans",
    "length",
    "piece",
    "offset",
    "block",
    "digest",
    "lines",
    "place",
    "draw",
    "count",
    "a.b",
)
