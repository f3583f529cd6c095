"""Joins that keep partitions balanced when join keys are skewed.

Two session settings tune this module:

* ``spark.tablewash.broadcastBytes``: the maximum measured size at which a lookup table is broadcast;
* ``spark.tablewash.minPieceRows``: the row count below which a key is never worth splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tablewash.frames import (
    aggregate,
    get_fields,
    observe_metrics,
    get_single_row,
    select_columns,
    materialize_locally,
    with_columns,
)
from tablewash.functions.sql import Sql, all_of, quote
from tablewash.functions.values import is_scalar, is_text, none_missing
from tablewash.workspace import checkpoint

BROADCAST_BYTES_CONF = "spark.tablewash.broadcastBytes"
MIN_PARTITION_ROWS_CONF = "spark.tablewash.minPieceRows"
_DEFAULTS = {BROADCAST_BYTES_CONF: 32 * 2**20, MIN_PARTITION_ROWS_CONF: 1000}

# Maximum number of equal-sized logical partitions per table, which bounds every sample and list of hot keys.
_MAX_PARTITIONS = 32_768
_TARGET_PARTITION_ROWS = 1_000_000
_SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its measured size and any additional metrics collected in the same pass."""

    table: DataFrame
    figures: Mapping[str, object]

    @property
    def n_rows(self) -> int:
        """The measured row count."""
        return self.figures["n_rows"]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.figures["n_bytes"] <= _get_int_conf(
            self.table, BROADCAST_BYTES_CONF
        )

    def renamed(self, *names: str) -> SizedTable:
        """Return the same table with its columns renamed by position."""
        return SizedTable(self.table.toDF(*names), self.figures)

    def bounding(self, derived_df: DataFrame) -> SizedTable:
        """Reuse this size as an upper bound for a DataFrame that is no larger, such as a filter or projection of it."""
        return SizedTable(derived_df, self.figures)


def measure_size(df: DataFrame) -> SizedTable:
    """Measure the size of a stored table with one scan of the selected columns."""
    return SizedTable(df, get_single_row(df.selectExpr(*_size_metrics(df))).asDict())


def materialize(
    df: DataFrame, *metrics: Sql, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedTable:
    """Materialize a DataFrame, by default to shared storage, collecting its size and ``metrics`` in the same pass."""
    observed_df, observation = observe_metrics(df, *_size_metrics(df), *metrics)
    return SizedTable(keep(observed_df), observation.get)


def lookup_join(
    df: DataFrame,
    lookup: SizedTable,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table on same-named columns, using a ``left``, ``inner``, ``semi`` or ``anti`` join.

    A small lookup is broadcast. Otherwise the hot keys in ``df`` are salted across several tasks and only
    their lookup rows are replicated. A stream cannot be sampled for hot keys, so it needs ``keyed_like``,
    a batch DataFrame with a similar key distribution, such as the files that have arrived so far.
    """
    if not on:
        raise ValueError("a lookup needs at least one key column")
    if lookup.fits_broadcast:
        return join_on(df, broadcast(lookup.table), on, how, match_nulls=match_nulls)
    left_df, right_df, join_keys = _salt_hot_keys(
        df,
        lookup.table,
        on,
        _find_hot_keys(df if keyed_like is None else keyed_like, on),
    )
    return join_on(left_df, right_df, join_keys, how, match_nulls=match_nulls).drop(
        "_salt"
    )


def lookup_with_duplicate_flags(
    df: DataFrame,
    lookup: SizedTable,
    on: Sequence[str],
    keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Combine ``flag_duplicates`` with a subsequent left ``lookup_join``, sharing one shuffle where possible.

    Joining a large lookup co-locates rows with the same join key, so keys that include the ``on`` columns need no
    extra shuffle to be counted. Rows with a hot join key bypass that shuffle and are joined separately to their
    few lookup rows.
    """
    colocated_keys = {flag: key for flag, key in keys.items() if set(on) <= set(key)}
    if lookup.fits_broadcast or not colocated_keys:
        return lookup_join(flag_duplicates(df, keys), lookup, on)
    hot_keys_df = _find_hot_keys(df, on)
    # Scale the partition count with the table so that partitions stay small enough to sort without spilling.
    n_partitions = max(
        _shuffle_partitions(df),
        min(_MAX_PARTITIONS, df.count() // _TARGET_PARTITION_ROWS),
    )
    df = flag_duplicates(
        df, {flag: key for flag, key in keys.items() if flag not in colocated_keys}
    )

    def is_duplicate(key: Sequence[str]) -> Sql:
        partition_by = ", ".join(map(quote, dict.fromkeys([*on, *key])))
        return f"{none_missing(get_fields(df, key))} AND count(*) OVER (PARTITION BY {partition_by}) > 1"

    def flag_and_join(input_df: DataFrame) -> DataFrame:
        repartitioned_df = input_df.repartition(n_partitions, *map(quote, on))
        flagged_df = with_columns(
            repartitioned_df,
            {flag: is_duplicate(key) for flag, key in colocated_keys.items()},
        )
        return join_on(flagged_df, lookup.table.hint("merge"), on, "left")

    def join_hot_keys(input_df: DataFrame, how: str) -> DataFrame:
        return join_on(input_df, broadcast(hot_keys_df), on, how, match_nulls=True)

    if hot_keys_df is None:
        return flag_and_join(df)
    hot_joined_df = lookup_join(
        flag_duplicates(join_hot_keys(df, "semi"), colocated_keys),
        measure_size(join_hot_keys(lookup.table, "semi")),
        on,
    )
    return flag_and_join(join_hot_keys(df, "anti")).unionByName(hot_joined_df)


def flag_duplicates(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a boolean column per named key marking rows with a duplicate key. Incomplete keys are never duplicates."""
    flagged_df = df
    for flag, key in keys.items():
        key_flags_df = aggregate(
            df.where(none_missing(get_fields(df, key))),
            key,
            f"count(*) > 1 AS {quote(flag)}",
        )
        flagged_df = lookup_join(
            flagged_df, materialize(key_flags_df.where(quote(flag))), key
        )
    return with_columns(
        flagged_df, {flag: f"{quote(flag)} IS NOT NULL" for flag in keys}
    )


def fan_out_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join DataFrames whose fan-out makes the join far more expensive than their size suggests.

    Spark would coalesce such small inputs into a few partitions. Here all shuffle partitions stay in use, and the
    hot keys in ``df`` are salted.
    """
    *salted_dfs, join_keys = _salt_hot_keys(df, other_df, on, _find_hot_keys(df, on))
    left_df, right_df = (
        side_df.repartition(_shuffle_partitions(df), *map(quote, join_keys))
        for side_df in salted_dfs
    )
    return join_on(left_df, right_df.hint("merge"), join_keys, "inner").drop("_salt")


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on same-named columns, preserving the left side's column order."""
    aliases = {name: f"_right_key{index}" for index, name in enumerate(on)}
    equality_op = "<=>" if match_nulls else "="
    condition = all_of(
        f"{quote(name)} {equality_op} {alias}" for name, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())


def sample_for_partitioning(
    df: DataFrame, at_most: int | None = None
) -> tuple[DataFrame, int] | None:
    """Sample a DataFrame so that a fixed number of sampled rows represents one partition.

    Returns the sample and that number, or ``None`` if all rows fit in one partition. The sample only affects
    partitioning, never results, so an upper bound on the row count (``at_most``) can be passed to skip the count.
    """
    n_rows = df.count() if at_most is None else at_most
    n_partitions = min(
        _MAX_PARTITIONS,
        max(4 * _shuffle_partitions(df), n_rows // _TARGET_PARTITION_ROWS),
    )
    rows_per_partition = max(
        _get_int_conf(df, MIN_PARTITION_ROWS_CONF), n_rows // n_partitions + 1
    )
    if n_rows <= rows_per_partition:
        return None
    samples_per_partition = min(_SAMPLES_PER_PARTITION, rows_per_partition)
    return (
        df.sample(fraction=samples_per_partition / rows_per_partition, seed=0),
        samples_per_partition,
    )


def _salt_hot_keys(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Salt the hot keys in ``df`` and replicate their rows in ``other_df``. Return both sides and the join keys."""
    if hot_keys_df is None:
        return df, other_df, on

    def with_salt(side_df: DataFrame, salt: Sql) -> DataFrame:
        joined_df = join_on(
            side_df, broadcast(hot_keys_df), on, "left", match_nulls=True
        )
        return with_columns(joined_df, {"_salt": salt}).drop("_salts")

    # The first scalar non-key column, usually an ID, distributes a key's rows, and the partition ID distributes
    # exact duplicates. Unlike a random salt, both are stable across task retries.
    non_key_cols = [
        quote(field.name)
        for field in df.schema
        if is_scalar(field) and field.name not in on
    ]
    hash_args = ", ".join(["spark_partition_id()", *non_key_cols[:1]])
    salted_df = with_salt(
        df, f"IF(_salts IS NULL, 0, pmod(xxhash64({hash_args}), _salts))"
    )
    return (
        salted_df,
        with_salt(other_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"),
        [*on, "_salt"],
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the keys estimated to exceed one partition, with the number of ``_salts`` each needs."""
    sampling_result = sample_for_partitioning(select_columns(df, on))
    if sampling_result is None:
        return None
    sample_df, samples_per_partition = sampling_result
    hot_keys_df = materialize_locally(
        aggregate(
            sample_df, on, f"count(*) DIV {samples_per_partition} + 1 AS _salts"
        ).where("_salts > 1")
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def _size_metrics(df: DataFrame) -> list[Sql]:
    """Build row count and size aggregates, approximating Spark's layout: 8 bytes per column plus variable-length data."""
    variable_length_cols = [
        quote(field.name)
        for field in df.schema
        if is_text(field) or not is_scalar(field)
    ]
    lengths = [
        f"coalesce(octet_length(CAST({name} AS STRING)), 0)"
        for name in variable_length_cols
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths])
    return ["count(*) AS n_rows", f"coalesce(sum({row_bytes}), 0) AS n_bytes"]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
