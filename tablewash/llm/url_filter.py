"""Rule-based URL filtering, falling back to character-level language models trained on the rule-matched URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tablewash.llm.execution import map_texts, sanitize_text
from tablewash.llm.fitting import Calibration, calibrate, is_held_out
from tablewash.llm.markov import MarkovModel, count_ngrams, fit_models, mean_log_ratio
from tablewash.workspace import store

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 4,
    min_frequency: float = 1e-5,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) a ``verdict`` from its matching rule, or else the models.

    All rule-matched URLs are used to train two Markov models with up to ``order`` characters of context, one for
    allowed and one for blocked URLs. A longer context is used only if its frequency reaches ``min_frequency``.
    ``log_ratio`` is the per-character log-likelihood ratio of the blocked model to the allowed model.
    ``block_chance`` is that score calibrated on a 20% holdout of the matched URLs, using models fit without them.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance``.
    Null URLs are scored as empty strings. Null ids and duplicate rows pass through, and duplicates count in
    training. The probability is 0.5 unless the holdout contains both classes, and a probability equal to
    ``block_threshold`` is allowed. URLs are never truncated, other columns are ignored regardless of their names,
    and empty input yields empty output.
    """
    verdicts_df = apply_url_rules(pages, rules)
    examples = verdicts_df.where("rule IS NOT NULL").select(
        sanitize_text("url").alias("text"),
        (col("verdict") == BLOCK).cast("int").alias("label"),
        is_held_out(col("url")).alias("held_out"),
    )
    counts_df = store(count_ngrams(examples, order))
    calibration = _calibrate(
        examples.where("held_out"),
        fit_models(counts_df.where("NOT held_out"), order, min_frequency),
    )

    scored_df = verdicts_df.withColumn(
        "log_ratio", _log_ratio("url", fit_models(counts_df, order, min_frequency))
    )
    block_prob = 1 / (1 + exp(-calibration(col("log_ratio"))))
    predicted_verdict = when(block_prob > block_threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumns(
        {"block_chance": block_prob, "verdict": coalesce("verdict", predicted_verdict)}
    )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each ``url`` into ``host`` and ``path`` and add the matching ``rule`` and ``verdict`` (null if none).

    The host follows the first ``://``; without one, host and path are empty. If several rules match, the longest
    takes precedence. Ties are broken by the longer host, then by block over allow.
    """
    url = sanitize_text("url")
    host = col("host")
    path = col("path")
    parsed_df = pages.select(
        "page_id",
        "url",
        translate(
            regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
        ).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    first_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_df.withColumn("first", first_match).select(
        *parsed_df.columns, "first.*"
    )


def _log_ratio(column: str, models: tuple[MarkovModel, MarkovModel]) -> Column:
    return map_texts(column, partial(mean_log_ratio, models=models), "double")


def _calibrate(
    examples: DataFrame, models: tuple[MarkovModel, MarkovModel]
) -> Calibration:
    """Calibrate on a histogram of all example scores. Mean log-ratios have a narrow range, so there are few bins."""
    scores_df = examples.select(
        F.round(_log_ratio("text", models), 2).alias("score"), "label"
    )
    bins = (
        scores_df.groupBy("score", "label")
        .count()
        .toArrow()
        .sort_by([("score", "ascending"), ("label", "ascending")])
    )
    return calibrate(*(bins[name].to_numpy() for name in ("score", "label", "count")))
