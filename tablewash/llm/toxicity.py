"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the inner product
of their vectors. This captures interactions that a linear model cannot, such as an insult and a group's name
scoring higher together than the sum of the two. See Rendle, "Factorization machines" (2010).

Terms are lowercased words and their stems, which let the model generalize to unseen variants of an insult.
Bursts (two or three nearby occurrences of a stem) are separate terms: any long text contains a few harmless words
that share a prefix with an insult, but abusive words occur close together and in varied forms. Features are
binary, so they are not diluted by document length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sqrt

from tablewash.llm.execution import slices_by_size, map_texts
from tablewash.llm.fitting import (
    Adam,
    sample_per_group,
    join_sample_values,
    sigmoid,
    get_valid_labels,
)
from tablewash.llm.text import (
    Characters,
    Words,
    hash_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tablewash.operators.skew import materialize
from tablewash.workspace import store

_STEM_LETTERS, _BURST_USES = (4, 5, 7), (2, 3)
# Maximum average distance, in words, between the occurrences in a burst.
_BURST_GAP = 128
# A term's hash is its word or stem hash, with the stem's occurrence count XORed into this many low bits.
_USE_BITS = max(_BURST_USES).bit_length()
# Approximately the significance of a term that occurs in 16 texts, all of them toxic.
_SIGNIFICANCE_THRESHOLD = 3.5
_STEPS_PER_PAIR_TEST = 5
# Non-monotone line search: the loss may not exceed the maximum of this many recent losses, allowing for momentum.
_RECENT_LOSSES = 10
# Growth factor for the step scale after backtracking, and the minimum scale the next step starts from.
_REACH_GROWTH, _MIN_REACH = 1.5, 1 / 256
_BLOCK_ENTRIES, _FITTING_THREADS = 1 << 16, 6


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the factorization machine.

    ``per_label`` caps the number of training texts per label. Every term found in at least two of them gets a
    weight and a latent vector. ``weight_penalty`` is the L1 penalty on the weights and ``factor_penalty`` is the L2
    penalty on the vectors. Terms outside the ``n_terms`` most associated with either label are regularized more
    heavily unless significant alone or in pairs, so the thousands of harmless words in a long text add no noise.
    """

    per_label: int = 4000
    n_terms: int = 1024
    n_factors: int = 4
    n_steps: int = 200
    weight_penalty: float = 0.0002
    factor_penalty: float = 0.5
    seed: int = 0


class _SparseBinaryMatrix:
    """A sparse binary matrix, such as a document-term matrix."""

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        n_rows: int,
        map_blocks: Callable = map,
    ) -> None:
        self.counts = np.bincount(rows, minlength=n_rows)
        self._columns = np.sort(rows.astype(np.int64) << 32 | columns) & 0xFFFFFFFF
        self._filled = np.flatnonzero(self.counts)
        self._map_blocks = map_blocks
        self._offsets = lengths_to_offsets(self.counts[self._filled])
        self._blocks = list(slices_by_size(self.counts[self._filled], _BLOCK_ENTRIES))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Multiply ``values`` by the transpose of this matrix, mapping per-column values to per-row sums."""
        totals = np.zeros((len(values), len(self.counts)), values.dtype)

        def sum_block(block: slice) -> None:
            start, stop = self._offsets[[block.start, block.stop]]
            entries = values.take(self._columns[start:stop], axis=1, mode="clip")
            totals[:, self._filled[block]] = np.add.reduceat(
                entries, self._offsets[block] - start, axis=1
            )

        list(self._map_blocks(sum_block, self._blocks))
        return totals


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine with one weight and one column of ``factors`` per hashed term."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score full texts from 0 to 1 in a single pass with no shuffle. Nulls are scored as empty strings."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = _SparseBinaryMatrix(
                *_to_coo_indices(_lookup_term_indices(texts, self.terms)), len(texts)
            )
            return pa.array(sigmoid(self.forward(features)[0].astype(np.float64)))

        return map_texts(text, predict_proba, "double")

    def forward(self, features: _SparseBinaryMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and the sum of its terms' latent vectors.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        linear_coefs = self.weights - np.square(self.factors).sum(axis=0) / 2
        totals = features.sums(np.vstack([linear_coefs, self.factors]))
        return self.bias + totals[0] + np.square(totals[1:]).sum(axis=0) / 2, totals[1:]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on ``labels`` and return each document's ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5).

    Null and empty texts are scored as having no terms. Every row is scored, including duplicates and rows with
    null ids, and empty input yields empty output. Texts are never truncated, and other columns are ignored
    regardless of their names. See ``fit_toxicity`` for how invalid labels are handled.
    """
    scored_df = docs.select(
        "doc_id", fit_toxicity(docs, labels, config).score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below 0.5, preserving all columns."""
    return docs.where(fit_toxicity(docs, labels, config).score("text") < 0.5)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit the model on a bounded sample of the documents listed in ``labels`` (``doc_id``, ``label``).

    Label 1 means toxic. Null, conflicting and unmatched labels are ignored; if none remain, nothing is classified
    as toxic. Terms are counted in Spark. For each sampled text, the driver collects one index per distinct term
    that also occurs in another sampled text.
    """
    matched_labels = get_valid_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_df = join_sample_values(
        docs,
        sample_per_group(matched_labels, ["label"], config.per_label, config.seed),
        "text",
    )
    sample = materialize(
        sampled_df, "coalesce(avg(label), 0) AS toxic_share", keep=store
    )
    terms, significance = _rank_terms(sample.table, sample.figures["toxic_share"])
    term_indices = map_texts(
        "text", partial(_lookup_term_indices, terms=terms), "array<int>"
    ).alias("slots")
    examples = (
        sample.table.select("doc_id", "label", "group_size", term_indices)
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_machine(examples, terms, significance, config)


def hashed_terms(
    texts: pa.Array, target_terms: np.ndarray | None = None
) -> pa.ListArray:
    """Return each text's distinct terms as hashes, using 64 bits so harmless words do not collide with insults.

    Words and stems that cannot produce any of ``target_terms`` are skipped to avoid sorting their occurrences.
    """
    text_indices, terms = map(
        np.concatenate,
        zip(*_terms_by_kind(Characters(texts).words(), target_terms), strict=True),
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, terms[np.argsort(text_indices, kind="stable")]
    )


def _terms_by_kind(
    words: Words, target_terms: np.ndarray | None
) -> Iterator[np.ndarray]:
    """Yield two-row arrays (text indices, term hashes) for words, then for the stems and bursts of each length."""
    text_indices = offsets_to_segment_ids(words.offsets)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_hashes = hash_texts(words.vocabulary).view(np.int64)

    def group_occurrences(
        hashes: np.ndarray, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (text, hash) pairs and each occurrence's position and pair id, sorted by pair, position."""
        if target_terms is not None:
            eligible = eligible & np.asarray(
                pc.is_in(hashes >> _USE_BITS, pa.array(target_terms >> _USE_BITS))
            )
        hash_ids = np.zeros(len(hashes), np.int64)
        hash_ids[eligible] = pa.array(hashes[eligible]).dictionary_encode().indices
        positions = np.flatnonzero(eligible[words.codes])
        positions = (
            np.sort(hash_ids[words.codes[positions]] << 32 | positions) & 0xFFFFFFFF
        )
        pairs = np.stack([text_indices[positions], hashes[words.codes[positions]]])
        is_new = np.diff(pairs, prepend=-1).any(axis=0)
        return pairs[:, is_new], positions, np.cumsum(is_new) - 1

    yield group_occurrences(vocab_hashes, word_lengths > 0)[0]
    for stem_length in _STEM_LETTERS:
        stem_hashes = hash_texts(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
        ).view(np.int64)
        pairs, positions, pair_ids = group_occurrences(
            stem_hashes, word_lengths >= stem_length
        )
        yield pairs ^ [[0], [1]]
        word_hashes = vocab_hashes[words.codes[positions]]
        for burst_size in _BURST_USES:
            first = slice(None, 1 - burst_size)
            last = slice(burst_size - 1, None)
            is_close = (pair_ids[first] == pair_ids[last]) & (
                positions[last] - positions[first] <= _BURST_GAP * (burst_size - 1)
            )
            n_bursts = np.bincount(
                pair_ids[last][is_close & (word_hashes[first] != word_hashes[last])]
            )
            yield pairs[:, np.flatnonzero(n_bursts)] ^ [[0], [burst_size]]


def _rank_terms(
    sample_df: DataFrame, toxic_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms found in at least two texts and their significance, most significant first.

    Significance measures how far a term's toxic text count deviates from the count expected by chance.
    """
    terms_df = sample_df.select(
        "label", map_texts("text", hashed_terms, "array<long>").alias("terms")
    )
    exploded_df = terms_df.select("label", explode("terms").alias("term"))
    counts_df = (
        exploded_df.groupBy("term")
        .agg(count("*").alias("n"), F.sum("label").alias("n_toxic"))
        .where("n > 1")
    )
    significance = F.abs(col("n_toxic") - col("n") * toxic_rate) / sqrt(col("n") + 1)
    ranked = counts_df.select("term", significance.alias("surprise")).toArrow()
    ranked = ranked.sort_by([("surprise", "descending"), ("term", "ascending")])
    return ranked["term"].to_numpy(), ranked["surprise"].to_numpy()


def _lookup_term_indices(texts: pa.Array, terms: np.ndarray) -> pa.ListArray:
    """Return each text's terms as indices into ``terms``, dropping out-of-vocabulary terms."""
    text_terms = hashed_terms(texts, terms)
    term_indices = pc.index_in(text_terms.values, pa.array(terms, pa.int64()))
    offsets = np.searchsorted(
        pc.indices_nonzero(term_indices.is_valid()).to_numpy(),
        text_terms.offsets.to_numpy(),
    )
    return pa.ListArray.from_arrays(offsets, term_indices.drop_null())


def _to_coo_indices(term_indices: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text term indices into COO row (text) and column (term) indices."""
    return (
        pc.list_parent_indices(term_indices).to_numpy(),
        term_indices.flatten().to_numpy(),
    )


def _fit_machine(
    examples: pa.Table,
    terms: np.ndarray,
    significance: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the regularized logistic loss over ``n_steps`` proximal gradient steps whose size decays to zero.

    Pairwise interactions grow quadratically, so a step size that suits one term overshoots when hundreds of common
    words are updated together. A backtracking line search therefore halves the latent vectors' step until the loss
    is at most its recent maximum. The bias and weights are linear, so they use the square root of that step scale.
    """
    labels = examples["label"].to_numpy()
    sample_weights = examples["group_size"].to_numpy() / np.bincount(labels)[labels]
    factors = np.random.default_rng(config.seed).normal(
        0, 0.01, (config.n_factors, len(terms))
    )
    prior = np.log((sample_weights @ labels + 1) / (sample_weights @ (1 - labels) + 2))
    model = FactorizationMachine(
        terms,
        *(np.float32(param) for param in ([prior], np.zeros(len(terms)), factors)),
    )
    if not len(labels):
        return model

    text_indices, term_indices = _to_coo_indices(examples["slots"].combine_chunks())
    with ThreadPoolExecutor(_FITTING_THREADS) as pool:
        by_text = _SparseBinaryMatrix(text_indices, term_indices, len(labels), pool.map)
        by_term = _SparseBinaryMatrix(term_indices, text_indices, len(terms), pool.map)
        loss_weights = sample_weights / sample_weights.sum()
        noise_scale = len(labels) ** -0.5
        # The threshold is the square of the largest z-score expected by chance among this many terms.
        z2_threshold = 2 * np.log(len(terms) + 1)
        is_tail_term = np.arange(len(terms)) >= config.n_terms
        grad_noise = np.sqrt(z2_threshold * by_term.counts) * np.std(
            loss_weights * (labels - loss_weights @ labels)
        )
        # With few labels some terms look predictive by chance, so penalize less significant terms much more.
        l1_penalty = (
            config.weight_penalty
            * noise_scale
            / (significance / _SIGNIFICANCE_THRESHOLD).clip(0.3, 1) ** 4
        )
        l1_penalty = np.float32(np.maximum(l1_penalty, is_tail_term * grad_noise))
        # Scale each term's latent vector so that a text's tail terms together initially count as a single term.
        scales = np.sqrt(
            by_term.counts
            * len(labels)
            / max(np.square(by_term.counts[is_tail_term]).sum(), 1)
        )
        scales, raw_factors = (
            np.float32(np.where(is_tail_term, scales.clip(max=1), 1)),
            model.factors.copy(),
        )
        np.multiply(raw_factors, scales, out=model.factors)
        bias, weights = (
            Adam(param, 0.3, config.n_steps) for param in (model.bias, model.weights)
        )
        factors = Adam(raw_factors, 0.1, config.n_steps)
        params = (model.bias, model.weights, raw_factors)
        l2_penalty = config.factor_penalty * noise_scale

        def compute_loss(logits: np.ndarray) -> float:
            penalty = (
                np.abs(l1_penalty * model.weights).sum()
                + l2_penalty * np.square(raw_factors).sum() / 2
            )
            return loss_weights @ (np.logaddexp(0, logits) - labels * logits) + penalty

        logits, factor_sums = model.forward(by_text)
        recent_losses, step_scale = deque(maxlen=_RECENT_LOSSES), 1.0
        for step in range(config.n_steps):
            errors = (loss_weights * (sigmoid(logits) - labels)).astype(np.float32)
            grads = by_term.sums(np.vstack([errors, errors * factor_sums]))
            factor_grads = grads[1:] - grads[0] * model.factors
            if step % _STEPS_PER_PAIR_TEST == 0:
                # Set the scale to 1 for terms whose interaction gradient is statistically significant.
                is_significant = np.square(factor_grads) > z2_threshold * by_term.sums(
                    np.square(errors * factor_sums)
                )
                selected = is_significant.any(axis=0) & (by_term.counts > z2_threshold)
                raw_factors[:, selected], scales[selected] = (
                    model.factors[:, selected],
                    1,
                )
            recent_losses.append(compute_loss(logits))
            prev_params = [param.copy() for param in params]
            bias.step(errors.sum(keepdims=True))
            weights.step(grads[0], lasso=l1_penalty)
            factors.step(factor_grads * scales + l2_penalty * raw_factors)
            updates = [
                param - prev for param, prev in zip(params, prev_params, strict=True)
            ]
            while True:
                step_sizes = step_scale**0.5, step_scale**0.5, step_scale
                for param, prev, update, step_size in zip(
                    params, prev_params, updates, step_sizes, strict=True
                ):
                    np.add(prev, step_size * update, out=param)
                np.multiply(raw_factors, scales, out=model.factors)
                logits, factor_sums = model.forward(by_text)
                if compute_loss(logits) <= max(recent_losses) or not step_scale:
                    break
                step_scale /= 2
            step_scale = min(max(step_scale * _REACH_GROWTH, _MIN_REACH), 1.0)
    return model
