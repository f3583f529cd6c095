"""Incremental column profiling that avoids rescanning previously processed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import (
    aggregate,
    get_fields,
    create_local_dataframe,
    select_columns,
    with_columns,
)
from tablewash.functions.sql import count_where
from tablewash.functions.values import (
    HLL_PRECISION,
    finite_or_null,
    finite_double,
    missing,
    value_hash,
)
from tablewash.operators.reshape import compute_partial_sketches, summarize
from tablewash.streaming.chunks import ChunkJob, Feed

# A KLL sketch of this size estimates the median with a rank error of about 0.5%.
_KLL_SIZE = 800


def profile_state(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one mergeable, bounded-size state row per numeric column, holding counts, moments and sketches."""
    input_exprs, agg_exprs = {}, {}
    for index, field in enumerate(get_fields(df, columns)):
        missing_column = f"_missing{index}"
        value_column = f"_value{index}"
        hash_column = f"_hash{index}"
        input_exprs |= {
            missing_column: missing(field),
            value_column: finite_double(field),
            hash_column: value_hash(finite_or_null(field)),
        }
        agg_exprs[field.name] = {
            "n_rows": "count(*)",
            "n_missing": count_where(missing_column),
            "n_finite": f"count({value_column})",
            "min_value": f"min({value_column})",
            "max_value": f"max({value_column})",
            "mean": f"avg({value_column})",
            "squared_deviations": f"coalesce(var_pop({value_column}) * count({value_column}), 0)",
            "distinct_sketch": f"hll_sketch_agg({hash_column}, {HLL_PRECISION})",
            "rank_sketch": f"kll_sketch_agg_double({value_column}, {_KLL_SIZE})",
        }
    # The empty state does not affect the totals, but ensures that every column appears in the result.
    empty_state_df = summarize(with_columns(df.limit(0), input_exprs), agg_exprs)
    column_window = "OVER (PARTITION BY column_name)"
    pooled_mean = f"try_divide(sum(mean * n_finite) {column_window}, sum(n_finite) {column_window})"
    return aggregate(
        with_columns(
            compute_partial_sketches(df, input_exprs, agg_exprs).union(empty_state_df),
            {"centre": pooled_mean},
        ),
        ["column_name"],
        *(f"sum({name}) AS {name}" for name in ("n_rows", "n_missing", "n_finite")),
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        "max(centre) AS mean",
        "coalesce(sum(squared_deviations + n_finite * pow(mean - centre, 2)), 0) AS squared_deviations",
        "hll_union_agg(distinct_sketch) AS distinct_sketch",
        f"kll_merge_agg_double(rank_sketch, {_KLL_SIZE}) AS rank_sketch",
    )


def merge_states(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge the profile states of two disjoint sets of rows, using a numerically stable variance update."""
    right_weight = "try_divide(b.n_finite, a.n_finite + b.n_finite)"
    mean_delta = "(b.mean - a.mean)"
    between_sum_squares = (
        f"coalesce({mean_delta} * {mean_delta} * a.n_finite * {right_weight}, 0)"
    )
    joined_df = left_df.alias("a").join(right_df.alias("b"), "column_name")
    return joined_df.selectExpr(
        "column_name",
        *(
            f"a.{name} + b.{name} AS {name}"
            for name in ("n_rows", "n_missing", "n_finite")
        ),
        "least(a.min_value, b.min_value) AS min_value",
        "greatest(a.max_value, b.max_value) AS max_value",
        f"coalesce(a.mean + {mean_delta} * {right_weight}, a.mean, b.mean) AS mean",
        f"a.squared_deviations + b.squared_deviations + {between_sum_squares} AS squared_deviations",
        "hll_union(a.distinct_sketch, b.distinct_sketch) AS distinct_sketch",
        "kll_sketch_merge_double(a.rank_sketch, b.rank_sketch) AS rank_sketch",
    )


def finalize_state(state_df: DataFrame) -> DataFrame:
    """Compute statistics from a profile state. ``n_distinct`` and ``median`` are approximate; the rest are exact."""
    return state_df.selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        "min_value",
        "max_value",
        "mean",
        "IF(n_finite > 1, sqrt(squared_deviations / (n_finite - 1)), NULL) AS stddev",
        "least(hll_sketch_estimate(distinct_sketch), n_finite) AS n_distinct",
        "IF(n_finite > 0, kll_sketch_get_quantile_double(rank_sketch, 0.5), NULL) AS median",
    )


class RunningProfile(ChunkJob):
    """Maintains a running profile by merging each micro-batch into the previously stored state."""

    def __init__(
        self, spark: SparkSession, feed: Feed, job_dir: str, columns: Sequence[str]
    ) -> None:
        super().__init__(spark, feed, job_dir)
        self._columns = list(columns)

    def result(self) -> DataFrame:
        """Return the profile of all rows processed so far."""
        if partitions := self._parts.parts():
            return finalize_state(self._parts.read_part(partitions[-1]))
        return finalize_state(
            profile_state(
                create_local_dataframe(self._spark, [], self._feed.schema),
                self._columns,
            )
        )

    def _stream(self) -> DataFrame:
        # Select the columns here because Spark cannot prune columns across foreachBatch.
        return select_columns(super()._stream(), self._columns)

    def _store(self, batch_df: DataFrame, number: int) -> None:
        state_df = profile_state(batch_df, self._columns)
        if partitions := self._parts.parts():
            state_df = merge_states(
                self._parts.read_part(partitions[-1], state_df.schema), state_df
            )
        self._parts.add(number, state_df)
