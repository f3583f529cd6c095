"""Skip-chain conditional random field (CRF) for word-level PII tagging.

Chain edges connect adjacent words. Skip edges connect mentions of the same word in a document, ignoring case,
accents and a trailing "s", so that evidence propagates between mentions. Skip edges create cycles, so marginals are
estimated with loopy belief propagation, run to convergence per document. See Sutton and McCallum, "Collective
segmentation and labeling of distant entities in information extraction" (2004).

Each iteration makes a forward and a backward pass over a word's mentions, and each mention receives the strongest
message from any other. Passing messages only between consecutive mentions would attenuate a cue, while summing
them would let many uncued mentions outweigh it.

Words inside a pattern match are clamped to its PII kind. Other words that neither start with a capital nor start
or end with a digit are clamped to "outside", so they need no node and only contribute to their neighbours' features.
The exception is a lowercase mention of a capitalised word that follows a cue, such as "vega" given "Dr. Vega".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.fitting import Adam
from tablewash.llm.identifiers import PII_KINDS, Span
from tablewash.llm.text import (
    CAPITAL,
    DIGIT,
    Characters,
    hash_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Label 0 is "outside"; the remaining labels follow the order of PII_KINDS.
N_LABELS = len(PII_KINDS) + 1
# Cue words that typically precede PII. Each group is one feature value with a learned weight.
CUES = {
    "title": ("mr", "mrs", "ms", "dr", "prof", "mme", "mlle", "sra", "srta"),
    "address": (
        "miss",
        "herr",
        "herrn",
        "frau",
        "monsieur",
        "madame",
        "señor",
        "señora",
    ),
    "field": ("name", "surname", "nachname", "nombre", "apellido", "prénom"),
    "phone": (
        "tel",
        "phone",
        "telephone",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
}
_CUE_WORDS = pa.array([word for words in CUES.values() for word in words])
_CUE_GROUPS = np.append(
    offsets_to_segment_ids(lengths_to_offsets([len(words) for words in CUES.values()]))
    + 1,
    0,
)
# Known word separators; any other separator maps to len(_GAPS). The first five can occur inside an entity.
_GAPS = pa.array([" ", "-", ".", ") ", "/", ". ", ", ", ": ", " (", ": (", ". ("])
_N_TIGHT_GAPS = 5
_TIGHT, _LOOSE, _SKIP = range(3)
_N_FEATURES, _VALUES_PER_FEATURE = 8, 256
# Require a stem of at least three letters so that "has" and "was" do not match the names Ha and Wa.
_FINAL_S = r"^(\pL{3,})s$"
# Convergence tolerances in log-odds: a document converges when no message changes by more than this in an iteration.
# Gradient steps need less precision than predictions.
_SETTLED, _SETTLED_IN_FITTING = 1e-3, 0.05
# Messages reverse direction a few times in early iterations. Each further reversal scales their update by _DAMPING.
_FREE_TURNS, _DAMPING = 4, np.float32(0.7)


class Graph:
    """CRF graph for a batch of texts, with pattern matches given as (text index, span) pairs."""

    def __init__(
        self, characters: Characters, matches: Iterable[tuple[int, Span]]
    ) -> None:
        words = characters.words()
        self._characters = characters
        self._words = words
        self._text_of = offsets_to_segment_ids(words.offsets)
        clamped = self._word_labels(matches)
        first_kind = characters.kinds[words.starts]
        last_kind = characters.kinds[words.ends - 1]
        is_candidate = (
            (first_kind == CAPITAL)
            | (first_kind == DIGIT)
            | (last_kind == DIGIT)
            | (clamped > 0)
        )
        keys = words.hashes() + self._text_of.astype(np.uint64)
        is_cued = _is_in(
            keys, keys[self._announced(np.flatnonzero(first_kind == CAPITAL))]
        )
        self._nodes = nodes = np.flatnonzero(is_candidate | is_cued)
        self.clamped = clamped[nodes]
        self.text_of = text_ids = self._text_of[nodes]

        lengths = (words.ends - words.starts)[nodes]
        prev_gap = self._gaps_before(nodes)
        next_gap = self._gaps_before(nodes + 1)
        adjacent = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(text_ids) == 0))
        is_tight = prev_gap[adjacent + 1] < _N_TIGHT_GAPS
        casing = _is_in(keys[nodes], keys[~is_candidate]) * (
            1 + is_cued[nodes] + ~is_candidate[nodes]
        )
        is_numeric = (first_kind[nodes] == DIGIT) | (last_kind[nodes] == DIGIT)
        shape = np.where(is_numeric, lengths.clip(max=20), lengths.clip(max=3)) * 2 + (
            first_kind[nodes] == last_kind[nodes]
        )
        cue = self._cues(nodes, 1)
        earlier_cue = self._cues(nodes, 2)
        # Short digit groups repeat by chance, so use the length of the whole number as a feature.
        run_ids = np.cumsum(
            ~np.isin(
                nodes,
                nodes[
                    adjacent[is_tight & is_numeric[adjacent] & is_numeric[adjacent + 1]]
                    + 1
                ],
            )
        )
        n_digits = (
            np.bincount(run_ids, lengths * is_numeric)[run_ids]
            .clip(max=20)
            .astype(np.int64)
        )
        values = [
            0 * shape,
            shape,
            prev_gap,
            next_gap,
            cue * (len(_GAPS) + 1) + prev_gap,
            earlier_cue,
            casing,
            n_digits,
        ]
        self.features = (
            np.stack(values) * 2
            + is_numeric
            + _VALUES_PER_FEATURE * np.arange(_N_FEATURES)[:, None]
        )

        linkable = np.flatnonzero(~self._in_mail_domain(nodes))
        stem_keys = hash_texts(
            _stem_words(words.vocabulary.take(words.codes[nodes]))
        ) + text_ids.astype(np.uint64)
        sorted_nodes = linkable[np.argsort(stem_keys[linkable], kind="stable")]
        repeats = np.flatnonzero(np.diff(stem_keys[sorted_nodes]) == 0)
        self.edges = {
            _TIGHT: (adjacent[is_tight], adjacent[is_tight] + 1),
            _LOOSE: (adjacent[~is_tight], adjacent[~is_tight] + 1),
            _SKIP: (sorted_nodes[repeats], sorted_nodes[repeats + 1]),
        }

    def labels(self, spans: Iterable[tuple[int, Span]]) -> np.ndarray:
        """Return each node's label from an overlapping span, or 0 if there is none."""
        return self._word_labels(spans)[self._nodes]

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Convert the labels of unclamped nodes to spans, merging same-label nodes connected by a tight edge."""
        labels = np.where(self.clamped > 0, 0, labels)
        left, right = self.edges[_TIGHT]
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[right] = labels[left] == labels[right]
        starts = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        ends = np.flatnonzero((labels > 0) & ~continues_span[1:])
        for label, first_word, last_word in zip(
            labels[starts], self._nodes[starts], self._nodes[ends], strict=True
        ):
            offset = self._characters.offsets[self._text_of[first_word]]
            start = self._words.starts[first_word] - offset
            end = self._words.ends[last_word] - offset
            yield int(self._text_of[first_word]), Span(
                PII_KINDS[label - 1], int(start), int(end)
            )

    def _word_labels(self, spans: Iterable[tuple[int, Span]]) -> np.ndarray:
        labels = np.zeros(len(self._text_of), np.int8)
        for text_id, span in spans:
            offset = self._characters.offsets[text_id]
            first = np.searchsorted(self._words.ends, offset + span.start, side="right")
            labels[first : np.searchsorted(self._words.starts, offset + span.end)] = (
                PII_KINDS.index(span.kind) + 1
            )
        return labels

    def _same_text(self, indices: np.ndarray, lag: int) -> np.ndarray:
        """Flag word indices that are in bounds and have a word ``lag`` positions earlier in the same text."""
        in_bounds = (indices >= lag) & (indices < len(self._text_of))
        return in_bounds & (
            self._text_of.take(indices, mode="clip")
            == self._text_of.take(indices - lag, mode="clip")
        )

    def _gaps_before(self, indices: np.ndarray) -> np.ndarray:
        gap_ids = np.full(len(indices), len(_GAPS))
        has_prev = self._same_text(indices, 1)
        gaps = self._characters.spans(
            self._words.ends[indices[has_prev] - 1],
            self._words.starts[indices[has_prev]],
        )
        gap_ids[has_prev] = pc.index_in(gaps, _GAPS).fill_null(len(_GAPS)).to_numpy()
        return gap_ids

    def _cues(self, indices: np.ndarray, lag: int) -> np.ndarray:
        prev_words = self._words.vocabulary.take(
            self._words.codes.take(indices - lag, mode="clip")
        )
        return _CUE_GROUPS[
            pc.index_in(prev_words, _CUE_WORDS).fill_null(-1).to_numpy()
        ] * self._same_text(indices, lag)

    def _announced(self, indices: np.ndarray) -> np.ndarray:
        """Filter sorted word indices to the consecutive runs that contain or closely follow a cue word."""
        run_ids = np.cumsum(
            (np.diff(indices, prepend=-2) > 1) | ~self._same_text(indices, 1)
        )
        return indices[
            np.isin(
                run_ids, run_ids[self._cues(indices, 1) + self._cues(indices, 2) > 0]
            )
        ]

    def _in_mail_domain(self, nodes: np.ndarray) -> np.ndarray:
        """Flag words in the domain of an email address, since they identify a provider rather than a person."""
        in_domain = np.zeros(len(nodes), bool)
        for prev, node in pairwise(
            np.flatnonzero(self.clamped == PII_KINDS.index("email") + 1)
        ):
            separator = chr(
                self._characters.points[self._words.starts[nodes[node]] - 1]
            )
            is_joined = (
                self._words.starts[nodes[node]] - self._words.ends[nodes[prev]] == 1
                and separator in ".-"
            )
            in_domain[node] = separator == "@" or (is_joined and in_domain[prev])
        return in_domain


@dataclass(frozen=True)
class SkipChainModel:
    """CRF weights: log-potentials per (label, feature value) and per label pair for each edge kind."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self, graph: Graph, tolerance: float = _SETTLED
    ) -> tuple[np.ndarray, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """Run belief propagation and return node marginals, plus expected label-pair counts and edges by edge kind.

        Converged documents are no longer updated, so each result is independent of the rest of the batch.
        """
        beliefs = sum(
            self.node_weights.take(values, axis=1) for values in graph.features
        )
        clamped_nodes = np.flatnonzero(graph.clamped)
        beliefs[:, clamped_nodes] = np.where(
            np.arange(N_LABELS)[:, None] == graph.clamped[clamped_nodes], 0, -60
        )
        potentials = np.exp(self.edge_weights)
        chain_messages = {
            kind: [_Messages(nodes, tolerance) for nodes in graph.edges[kind]]
            for kind in (_TIGHT, _LOOSE)
        }
        mentions, word_ids = _mentions_by_word(*graph.edges[_SKIP])
        skip_messages = _Messages(mentions, tolerance)
        senders = np.zeros(len(mentions), np.int64)

        unconverged = np.ones(graph.text_of.max(initial=-1) + 1, bool)
        while unconverged.any():
            changed = []
            for kind, (left, right) in chain_messages.items():
                active = np.flatnonzero(unconverged[graph.text_of[left.nodes]])
                for source, target, potential in (
                    (left, right, potentials[kind].T),
                    (right, left, potentials[kind]),
                ):
                    changed.append(
                        target.deliver(
                            beliefs,
                            active,
                            _compute_message(
                                potential, source.without(beliefs, active)
                            ),
                        )
                    )
            active = np.flatnonzero(unconverged[graph.text_of[mentions]])
            strongest, messages = _strongest_messages(
                potentials[_SKIP],
                skip_messages.without(beliefs, active),
                word_ids[active],
            )
            senders[active] = active[strongest]
            changed.append(skip_messages.deliver(beliefs, active, messages))
            unconverged = (
                np.bincount(
                    graph.text_of[np.concatenate(changed)], minlength=len(unconverged)
                )
                > 0
            )

        # Deduplicate edges: two mentions that are each other's sender count as one edge.
        positions = np.arange(len(mentions))
        skip_edges = np.sort([senders, positions], axis=0)[
            :, (senders[senders] != positions) | (senders < positions)
        ]
        endpoints = {
            kind: [(side, np.arange(len(side.nodes))) for side in sides]
            for kind, sides in chain_messages.items()
        }
        pair_counts, edges = np.zeros_like(potentials), {}
        for kind, sides in (
            endpoints | {_SKIP: [(skip_messages, indices) for indices in skip_edges]}
        ).items():
            left, right = (side.without(beliefs, indices) for side, indices in sides)
            pair_counts[kind] = potentials[kind] * (
                (left / (left * (potentials[kind] @ right)).sum(axis=0)) @ right.T
            )
            edges[kind] = tuple(side.nodes[indices] for side, indices in sides)
        return _softmax(beliefs), pair_counts, edges


class _Messages:
    """Latest incoming message for each of ``nodes``, which must be distinct."""

    def __init__(self, nodes: np.ndarray, tolerance: float) -> None:
        self.nodes, self._tolerance = nodes, tolerance
        self._sent = np.zeros((N_LABELS, len(nodes)), np.float32)
        self._turns = np.zeros(self._sent.shape, np.uint8)

    def without(self, beliefs: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the selected nodes' label probabilities excluding these messages (the cavity distributions)."""
        return _softmax(
            beliefs.take(self.nodes[indices], axis=1) - self._sent.take(indices, axis=1)
        )

    def deliver(
        self, beliefs: np.ndarray, indices: np.ndarray, messages: np.ndarray
    ) -> np.ndarray:
        """Update the selected messages and ``beliefs`` in place, and return the nodes that have not converged.

        Messages are bounded, so any that keep changing must oscillate. Damping the oscillation ensures convergence.
        """
        reversals = self._turns.take(indices, axis=1)
        delta = messages - self._sent.take(indices, axis=1)
        oscillating = reversals > _FREE_TURNS
        delta[oscillating] *= _DAMPING ** (reversals[oscillating] - _FREE_TURNS)
        changed = np.abs(delta) > self._tolerance
        # A message is increasing after an even number of reversals and decreasing after an odd number.
        self._turns[:, indices] = reversals + (
            changed & ((delta < 0) != (reversals & 1))
        )
        self._sent[:, indices] += delta
        beliefs[:, self.nodes[indices]] += delta
        return self.nodes[indices[changed.any(axis=0)]]


def fit_skip_chain(
    graph: Graph, labels: np.ndarray, n_steps: int = 80, l2_penalty: float = 0.3
) -> SkipChainModel:
    """Fit the CRF by maximising the L2-regularised label likelihood, using approximate (loopy) marginals."""
    model = SkipChainModel(
        np.zeros((N_LABELS, _N_FEATURES * _VALUES_PER_FEATURE), np.float32),
        np.zeros((len(graph.edges), N_LABELS, N_LABELS), np.float32),
    )
    targets = np.float32(
        np.arange(N_LABELS)[:, None]
        == np.where(graph.clamped > 0, graph.clamped, labels)
    )
    node_optimizer = Adam(model.node_weights, 0.3, n_steps)
    edge_optimizer = Adam(model.edge_weights, 0.15, n_steps)
    for _ in range(n_steps):
        probs, expected_counts, edges = model.marginals(graph, _SETTLED_IN_FITTING)
        observed_counts = np.stack(
            [targets[:, left] @ targets[:, right].T for left, right in edges.values()]
        )
        residuals = np.tile(probs - targets, _N_FEATURES)
        gradients = [
            np.bincount(graph.features.ravel(), row, model.node_weights.shape[1])
            for row in residuals
        ]
        node_optimizer.step(np.stack(gradients) + l2_penalty * model.node_weights)
        edge_optimizer.step(
            expected_counts - observed_counts + l2_penalty * model.edge_weights
        )
    return model


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _stem_words(words: pa.Array) -> pa.Array:
    """Strip accents and a trailing plural or possessive "s" from lowercase words."""
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(words, "NFKD"), r"\p{Mn}", ""
    )
    return pc.replace_substring_regex(unaccented, _FINAL_S, r"\1")


def _mentions_by_word(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes on skip edges, grouped by word and in text order, along with each node's word id."""
    is_start = src != np.roll(dst, 1)
    starts = np.flatnonzero(is_start)
    word_ids = np.cumsum(is_start)
    return np.insert(dst, starts, src[starts]), np.insert(
        word_ids, starts, word_ids[starts]
    )


def _strongest_messages(
    potential: np.ndarray, probs: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each mention, return the index and message of the word's other mention with the strongest PII evidence."""
    forward = _compute_message(potential.T, probs)
    backward = _compute_message(potential, probs)
    left_idx, left_score = _exclusive_running_max(forward[1:].max(axis=0), word_ids)
    right_idx, right_score = (
        arr[::-1]
        for arr in _exclusive_running_max(
            backward[1:].max(axis=0)[::-1], -word_ids[::-1]
        )
    )
    right_idx = len(word_ids) - 1 - right_idx
    use_left = left_score >= right_score
    messages = np.where(
        use_left, forward.take(left_idx, axis=1), backward.take(right_idx, axis=1)
    )
    return np.where(use_left, left_idx, right_idx), messages


def _exclusive_running_max(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and value of the largest preceding element in the same group.

    ``group_ids`` must be sorted ascending. The first element of each group gets the value ``-inf``.
    """
    # Use integer keys so that rounding does not depend on the group id.
    keys = (group_ids << 32) + (values * 2**16).astype(np.int64)
    new_max_indices = np.where(
        keys == np.maximum.accumulate(keys), np.arange(len(keys)), 0
    )
    indices = np.roll(np.maximum.accumulate(new_max_indices), 1)
    return indices, np.where(
        np.diff(group_ids, prepend=group_ids[:1] - 1) == 0, values[indices], -np.inf
    )


def _compute_message(potential: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Compute edge messages from the senders' label probabilities, as log-odds relative to the "outside" label."""
    scores = potential @ probs
    return np.log(scores / scores[0])


def _softmax(logits: np.ndarray) -> np.ndarray:
    # Clip the logits from below to avoid subnormal floats, which make arithmetic very slow.
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -40))
    return exp_logits / exp_logits.sum(axis=0)
