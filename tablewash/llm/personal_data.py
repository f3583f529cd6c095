"""PII detection and redaction: pattern matching for unambiguous cases, a skip-chain CRF for the rest.

The CRF detects names, local phone numbers and card numbers from context, and propagates each detection to other
mentions in the same document, e.g. from "Dr. Vega" or "ana.vega@example.org" to a bare "Vega" pages later.
"""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, when, xxhash64

from tablewash.frames import collect_small, limit_partitions
from tablewash.llm.execution import map_texts, sanitize_text
from tablewash.llm.identifiers import PII_KINDS, Span, find_identifiers
from tablewash.llm.mentions import inject_synthetic_mentions
from tablewash.llm.skip_chain import Graph, SkipChainModel, fit_skip_chain
from tablewash.llm.text import Characters

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_pattern", pa.bool_()),
    ]
)
_PASSAGE_CHARACTERS = 400


def find_personal_data(
    docs: DataFrame, model: SkipChainModel | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full ``text``, in one pass without a shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag. Spans
    are sorted by kind in ``PII_KINDS`` order, then by start; pattern matches of different kinds may overlap. If
    no ``model`` is given, one is fitted on ``docs``.

    Null and empty texts have no spans, each text is a single CRF regardless of length, and words with tied
    labels are treated as non-PII. Null ids and duplicate rows pass through, other columns are ignored regardless
    of name, and empty input yields empty output.
    """
    model = model or fit_tagger(docs)

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [(*span, by_pattern) for span, by_pattern in spans]
                for spans in _tag_spans(texts, model)
            ],
            pa.list_(_SPAN_TYPE),
        )

    return_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return docs.select(
        "doc_id", map_texts("text", detect_spans, return_type).alias("spans")
    )


def redact(text: Column, model: SkipChainModel) -> Column:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlapping spans merge into the first; nulls stay null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), _tag_spans(texts, model), strict=True)
        return pa.array(
            [
                _mask_spans(raw_text, [span for span, _ in spans])
                for raw_text, spans in pairs
            ],
            pa.string(),
        )

    return when(text.isNotNull(), map_texts(text, redact_batch, "string"))


def fit_tagger(docs: DataFrame, n_passages: int = 400, seed: int = 0) -> SkipChainModel:
    """Fit the CRF on passages from at most ``n_passages`` documents, injected with labelled synthetic mentions.

    The passages provide corpus-specific negative examples of capitalized words and numbers. Passages are reused
    if the corpus is too small; an empty corpus trains on the synthetic mentions alone.
    """
    rng, text = Random(seed), sanitize_text("text")
    row_hash = xxhash64("doc_id", "text", lit(seed))
    start = (
        pmod(row_hash, greatest(length(text) - _PASSAGE_CHARACTERS, lit(1))).cast("int")
        + 1
    )
    sampled = docs.where(row_hash % max(1, docs.count() // (4 * n_passages)) == 0)
    candidates = sampled.select(
        row_hash.alias("draw"),
        substring(text, start, _PASSAGE_CHARACTERS).alias("passage"),
    )
    passages = [
        row.passage
        for row in collect_small(
            limit_partitions(candidates).orderBy("draw").limit(n_passages)
        )
    ] or [""]

    examples = [
        inject_synthetic_mentions(passages[i % len(passages)], rng)
        for i in range(n_passages)
    ]
    graph, _ = _build_crf_graph(
        pa.array([passage for passage, _ in examples], pa.string())
    )
    gold_spans = [
        (text_idx, span)
        for text_idx, (_, spans) in enumerate(examples)
        for span in spans
    ]
    return fit_skip_chain(graph, graph.labels(gold_spans))


def _build_crf_graph(texts: pa.Array) -> tuple[Graph, list[tuple[int, Span]]]:
    """Return the CRF graph and pattern matches for a batch. Only texts containing a digit or ``@`` can match."""
    characters = Characters(texts)
    trigger_positions = np.flatnonzero(
        (characters.points - ord("0") < 10) | (characters.points == ord("@"))
    )
    candidates = np.flatnonzero(
        np.diff(np.searchsorted(trigger_positions, characters.offsets))
    ).tolist()
    matches = [
        (text_idx, span)
        for text_idx in candidates
        for span in find_identifiers(texts[text_idx].as_py())
    ]
    return Graph(characters, matches), matches


def _tag_spans(texts: pa.Array, model: SkipChainModel) -> list[list[tuple[Span, bool]]]:
    """Return the sorted ``(span, by_pattern)`` pairs for each text."""
    graph, matches = _build_crf_graph(texts)
    spans_by_text: list[list[tuple[Span, bool]]] = [[] for _ in range(len(texts))]
    for by_pattern, spans in (
        (True, matches),
        (False, graph.spans(model.marginals(graph)[0].argmax(axis=0))),
    ):
        for text_idx, span in spans:
            spans_by_text[text_idx].append((span, by_pattern))
    return [
        sorted(spans, key=lambda pair: (PII_KINDS.index(pair[0].kind), pair[0].start))
        for spans in spans_by_text
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
