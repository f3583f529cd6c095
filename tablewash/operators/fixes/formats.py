"""Standardize string columns and cast them to target types. Unparseable values become null, never a guess."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tablewash.frames import get_fields, with_columns
from tablewash.functions.amounts import parse_amount
from tablewash.functions.contacts import standard_email, standard_phone
from tablewash.functions.spelling import DATE_FORMATS, spelled, parse_date
from tablewash.functions.sql import Sql, count_true, quote
from tablewash.functions.text import standardize_label, squeeze, normalize_label

# Standardization function for each type of customer field.
STANDARD_FORMS: dict[str, Callable[[Sql], Sql]] = {
    "text": squeeze,
    "code": lambda text: f"upper({squeeze(text)})",
    "email": standard_email,
    "phone": standard_phone,
    "date": lambda text: parse_date(f"trim({text})"),
}


def convert_columns(
    df: DataFrame, conversions: Mapping[str, Sql], count_lost: str | None = None
) -> DataFrame:
    """Apply column conversions; ``count_lost`` names a new column that counts failed conversions per row."""
    converted_df, loss_flags = convert_with_loss_flags(df, conversions)
    count_exprs = (
        [f"{count_true(loss_flags.values())} AS {quote(count_lost)}"]
        if count_lost
        else []
    )
    return converted_df.selectExpr(*map(quote, df.columns), *count_exprs)


def convert_with_loss_flags(
    df: DataFrame, conversions: Mapping[str, Sql]
) -> tuple[DataFrame, dict[str, Sql]]:
    """Return the converted DataFrame and a predicate per column that flags non-null values converted to null."""
    flag_cols = {
        field.name: f"_given{i}" for i, field in enumerate(get_fields(df, conversions))
    }
    not_null_exprs = {
        flag_col: f"{quote(name)} IS NOT NULL" for name, flag_col in flag_cols.items()
    }
    loss_flags = {
        name: f"{flag_col} AND {quote(name)} IS NULL"
        for name, flag_col in flag_cols.items()
    }
    return with_columns(df, {**conversions, **not_null_exprs}), loss_flags


def fix_types(
    df: DataFrame,
    types: Mapping[str, DataType],
    *,
    trim: bool = False,
    count_lost: str | None = None,
) -> DataFrame:
    """Parse string columns into the given types, optionally trimming them first."""
    text_exprs = {
        name: f"trim({quote(name)})" if trim else quote(name) for name in types
    }
    return convert_columns(
        df, {name: spelled(text_exprs[name], types[name]) for name in types}, count_lost
    )


def fix_dates(
    df: DataFrame,
    column: str,
    formats: Sequence[str] = DATE_FORMATS,
    count_lost: str | None = None,
) -> DataFrame:
    """Parse mixed-format date strings using the first format that matches the trimmed value."""
    return convert_columns(
        df, {column: parse_date(f"trim({quote(column)})", formats)}, count_lost
    )


def fix_amounts(
    df: DataFrame, column: str, precision: int = 14, count_lost: str | None = None
) -> DataFrame:
    """Parse amounts in mixed financial notations into exact decimals."""
    return convert_columns(
        df, {column: parse_amount(quote(column), precision)}, count_lost
    )


def fix_labels(
    df: DataFrame,
    column: str,
    *,
    case: str | None = "lower",
    placeholders: Collection[str] = ("",),
    variants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Standardize a free-text category: whitespace and case first, then placeholders and known variants."""
    normalized_df = with_columns(df, {column: normalize_label(quote(column), case)})
    return with_columns(
        normalized_df,
        {column: standardize_label(quote(column), placeholders, variants or {})},
    )


def standardization_exprs(forms: Mapping[str, str]) -> dict[str, Sql]:
    """Build expressions for ``convert_columns`` from a mapping of column names to ``STANDARD_FORMS`` keys."""
    if unknown := sorted(set(forms.values()) - set(STANDARD_FORMS)):
        raise ValueError(f"unknown forms {unknown}; choose from {list(STANDARD_FORMS)}")
    return {name: STANDARD_FORMS[form](quote(name)) for name, form in forms.items()}
