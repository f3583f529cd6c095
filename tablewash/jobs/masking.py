"""Job that masks PII in free-text columns and exports the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.frames import collect_small, observe_metrics, with_columns
from tablewash.functions.contacts import (
    count_emails,
    count_phones,
    mask_emails,
    mask_phones,
)
from tablewash.functions.sql import quote
from tablewash.sources import files
from tablewash.sources.parquet import export_parquet
from tablewash.templates.compliance import count_personal_identifiers

# Mask email addresses first, since they can contain digit sequences that look like phone numbers.
_MASKING_PASSES = {
    "n_emails": (count_emails, mask_emails),
    "n_phones": (count_phones, mask_phones),
}


def mask_and_export(table: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Replace emails with ``[EMAIL]`` and phone numbers with ``[PHONE]`` anywhere in the text, without a shuffle.

    Writes ``masked/``, with per-row replacement counts in ``n_emails`` and ``n_phones``, and returns the written
    table. The output is rescanned, and ``report.json`` is written only if no identifiers remain. Identifier
    values never appear in the report or in error messages.
    """
    spark = table.sparkSession
    files.require_empty_folder(spark, output)
    masked_df = table
    count_aliases = {
        metric: {name: f"_{metric}{i}" for i, name in enumerate(columns)}
        for metric in _MASKING_PASSES
    }
    for metric, (count_fn, mask_fn) in _MASKING_PASSES.items():
        masked_df = with_columns(
            masked_df,
            {
                alias: count_fn(quote(name))
                for name, alias in count_aliases[metric].items()
            },
        )
        mask_exprs = {
            name: f"IF({alias} > 0, {mask_fn(quote(name))}, {quote(name)})"
            for name, alias in count_aliases[metric].items()
        }
        masked_df = with_columns(
            masked_df, mask_exprs | {metric: " + ".join(count_aliases[metric].values())}
        )

    aliases = [
        alias for by_column in count_aliases.values() for alias in by_column.values()
    ]
    observed_df, observation = observe_metrics(
        masked_df, *(f"coalesce(sum({alias}), 0) AS {alias}" for alias in aliases)
    )
    written_df = export_parquet(observed_df.drop(*aliases), f"{output}/masked")
    if remaining_pii := collect_small(
        count_personal_identifiers(written_df, columns).where("n_matches > 0")
    ):
        raise ValueError(
            f"identifiers are left in {sorted({row.column_name for row in remaining_pii})} of {output}/masked"
        )
    report = {
        name: {
            metric: observation.get[count_aliases[metric][name]]
            for metric in _MASKING_PASSES
        }
        for name in columns
    }
    files.write_json(spark, f"{output}/report.json", report)
    return written_df
