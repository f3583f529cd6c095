"""Job that repairs location columns against reference zones and logs every changed cell."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewash.frames import with_columns
from tablewash.functions.sql import differs, literal, quote, struct
from tablewash.operators.fixes.locations import LocationColumns, repair_locations
from tablewash.operators.reshape import unpivot_records
from tablewash.sources import files
from tablewash.sources.parquet import export_parquet


def repair_and_log(
    table: DataFrame,
    zones: DataFrame,
    columns: LocationColumns,
    row_key: str,
    output: str,
) -> DataFrame:
    """Repair location columns, log the changes and return the written table.

    Writes ``changes/``, with each changed cell's old and new values as strings, followed by ``repaired/``.
    See ``repair_locations`` for the ``zones`` table and the repair logic.
    """
    files.require_empty_folder(table.sparkSession, output)
    with_originals_df = with_columns(
        table, {"_old": struct({name: quote(name) for name in columns})}
    )
    repaired_df = repair_locations(with_originals_df, zones, columns)
    change_exprs = (
        {
            "column_name": f"IF({differs(f'_old.{quote(name)}', quote(name))}, {literal(name)}, NULL)",
            "old_value": f"string(_old.{quote(name)})",
            "new_value": f"string({quote(name)})",
        }
        for name in columns
    )
    export_parquet(
        unpivot_records(repaired_df, change_exprs, [row_key]).where(
            "column_name IS NOT NULL"
        ),
        f"{output}/changes",
    )
    return export_parquet(repaired_df.drop("_old"), f"{output}/repaired")
