"""Repair coordinates and zones against a reference table of bounding boxes.

The boxes are indexed by grid cell, so each point is matched to a few candidate boxes with an equi-join on its
cell instead of a cross join with every box.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, get_single_row, with_columns
from tablewash.functions.sql import Sql, literal, quote
from tablewash.operators.skew import SizedTable, lookup_join, materialize, measure_size

# The cell size is the average box extent, increased if needed so no box spans more than this many cells per axis.
_MAX_CELLS_ACROSS = 64


class LocationColumns(NamedTuple):
    """Names of the coordinate and zone columns."""

    latitude: str
    longitude: str
    zone: str
    zone_name: str


def repair_locations(
    df: DataFrame, zones_df: DataFrame, columns: LocationColumns
) -> DataFrame:
    """Repair each row's coordinates and zone, recording the outcomes in ``point_fix`` and ``zone_fix``.

    ``zones_df`` has one row per ``zone_id``, with ``zone_name``, ``min_lat``, ``max_lat``, ``min_lon`` and ``max_lon``.

    A point inside a bounding box is ``kept``. Otherwise it is ``swapped`` if swapping its coordinates puts it in
    one, left as ``off_map`` if its coordinates are valid and not (0, 0), or else ``cleared``. A zone found in
    ``zones_df`` is ``kept``. Any other is set to the smallest ``zone_id`` whose box contains the repaired point
    (``located``), or to null if there is none (``unknown``).
    """
    lat, lon, zone = (quote(name) for name in columns[:3])
    grid = _GridIndex(zones_df)
    matched_df = grid.with_zone(
        grid.with_zone(df, lat, lon, "_as_given"), lon, lat, "_if_swapped"
    )
    is_valid_point = f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 AND ({lat} != 0 OR {lon} != 0)"
    lookup = measure_size(
        zones_df.selectExpr(
            f"zone_id AS {zone}", "zone_name AS _listed_name", "true AS _listed"
        )
    )
    classified_df = with_columns(
        lookup_join(matched_df, lookup, [columns.zone]),
        {
            "point_fix": "CASE WHEN _as_given IS NOT NULL THEN 'kept' WHEN _if_swapped IS NOT NULL THEN 'swapped' "
            f"WHEN {is_valid_point} THEN 'off_map' ELSE 'cleared' END",
            "_box": "coalesce(_as_given, _if_swapped)",
        },
    )

    def repair_coordinate(original: Sql, swapped: Sql) -> Sql:
        return f"CASE point_fix WHEN 'swapped' THEN {swapped} WHEN 'cleared' THEN NULL ELSE {original} END"

    repair_exprs = {
        columns.latitude: repair_coordinate(lat, lon),
        columns.longitude: repair_coordinate(lon, lat),
        columns.zone: f"IF(_listed, {zone}, _box.zone_id)",
        columns.zone_name: "IF(_listed, _listed_name, _box.zone_name)",
        "zone_fix": "CASE WHEN _listed THEN 'kept' WHEN _box IS NOT NULL THEN 'located' ELSE 'unknown' END",
    }
    return with_columns(classified_df, repair_exprs).selectExpr(
        *map(quote, df.columns), "point_fix", "zone_fix"
    )


class _GridIndex:
    """Spatial index that maps each grid cell to the bounding boxes intersecting it, sorted by ``zone_id``."""

    def __init__(self, zones_df: DataFrame) -> None:
        boxes_df = zones_df.where(
            "max_lat - min_lat BETWEEN 0 AND 360 AND max_lon - min_lon BETWEEN 0 AND 720"
        )
        extent = "greatest(max_lat - min_lat, max_lon - min_lon)"
        (size,) = get_single_row(
            boxes_df.selectExpr(
                f"greatest(avg({extent}), max({extent}) / {_MAX_CELLS_ACROSS})"
            )
        )
        self._size = literal(float(size or 1))
        indexed_df = boxes_df.selectExpr(
            "*", "struct(zone_id, zone_name, min_lat, max_lat, min_lon, max_lon) AS box"
        )
        for axis in ("lat", "lon"):
            cell_range = (
                f"sequence({self._cell(f'min_{axis}')}, {self._cell(f'max_{axis}')})"
            )
            indexed_df = with_columns(
                indexed_df, {f"_{axis}_cell": f"explode({cell_range})"}
            )
        self._cells: SizedTable = materialize(
            aggregate(
                indexed_df,
                ["_lat_cell", "_lon_cell"],
                "sort_array(collect_list(box)) AS _boxes",
            )
        )

    def with_zone(
        self, df: DataFrame, lat: Sql, lon: Sql, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the first bounding box that contains the point (bounds are inclusive)."""
        cells = {"_lat_cell": self._cell(lat), "_lon_cell": self._cell(lon)}
        in_box = f"{lat} BETWEEN box.min_lat AND box.max_lat AND {lon} BETWEEN box.min_lon AND box.max_lon"
        joined_df = lookup_join(with_columns(df, cells), self._cells, list(cells))
        return with_columns(
            joined_df, {output_col: f"get(filter(_boxes, box -> {in_box}), 0)"}
        ).drop("_boxes", *cells)

    def _cell(self, coordinate: Sql) -> Sql:
        return f"floor({coordinate} / {self._size})"
