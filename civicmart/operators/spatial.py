"""Exact proximity searches that avoid all-pairs comparisons in dense areas.

Inputs must have ``latitude`` and ``longitude`` columns with values in the valid range.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.geo import (
    EARTH_RADIUS_METRES,
    METRES_PER_DEGREE,
    POINT,
    great_circle_distance_metres,
)
from civicmart.functions.rows import is_distinct_from
from civicmart.functions.times import elapsed_micros, to_micros
from civicmart.operators.sequences import PartitionedSequences
from civicmart.operators.skew import find_hot_keys, lookup_join
from civicmart.session import checkpoint

# Cells per side of a block. A power of two keeps rounding consistent between cells and blocks.
BLOCK_CELLS = 16
# Period length as a multiple of the lookback window, so few events are copied into the next period.
PERIOD_LOOKBACKS = 16
# Cells with more candidates than this are subdivided before searching.
CROWDED_CELL = 256
# Distances are rounded to metres, so cells much smaller than a metre are indistinguishable.
MIN_CELL_METRES = 0.25
# Added to every radius so that floating-point error cannot exclude a cell on the boundary.
_TOLERANCE_METRES = 0.001


@dataclass(frozen=True)
class MetricGrid:
    """A global grid whose cells are at most ``metres`` high and wide.

    The globe is divided into latitude bands, and each band into sectors according to its
    circumference. A search radius therefore covers a constant number of cells, including at the
    poles and across the antimeridian.
    """

    metres: float

    @property
    def diagonal(self) -> float:
        """Upper bound on the distance between two points in the same cell."""
        return self.metres * math.sqrt(2) + _TOLERANCE_METRES

    def cell(self) -> Column:
        """Return the ID of the cell containing each row's point."""
        band = self._band_at(F.col("latitude"))
        num_sectors = self._sectors_in(band)
        return self._cell_id(
            band, self._sector_at(F.col("longitude"), num_sectors), num_sectors
        )

    def spread(self, rows: DataFrame, radius: float, name: str) -> DataFrame:
        """Explode to one row per cell that may be within ``radius``, with its ID in ``name``."""
        angle = (radius + _TOLERANCE_METRES) / EARTH_RADIUS_METRES
        latitude = F.col("latitude")
        longitude = F.col("longitude")
        num_sectors = F.col("_sectors")
        south = self._band_at(F.greatest(latitude - math.degrees(angle), F.lit(-90)))
        north = self._band_at(F.least(latitude + math.degrees(angle), F.lit(90)))
        sine = math.sin(angle) / F.cos(F.radians(latitude))
        half_width = F.when(sine < 1, F.degrees(F.asin(sine))).otherwise(180.0)
        west = self._sector_at(longitude - half_width, num_sectors)
        east = F.least(
            self._sector_at(longitude + half_width, num_sectors), west + num_sectors - 1
        )
        return (
            rows.withColumn("_band", F.explode(F.sequence(south, north)))
            .withColumn("_sectors", self._sectors_in(F.col("_band")))
            .withColumn("_sector", F.explode(F.sequence(west, east)))
            .withColumn(
                name, self._cell_id(F.col("_band"), F.col("_sector"), num_sectors)
            )
            .drop("_band", "_sectors", "_sector")
        )

    def _band_at(self, latitude: Column) -> Column:
        return F.floor(latitude * (METRES_PER_DEGREE / self.metres))

    def _sectors_in(self, band: Column) -> Column:
        min_abs_latitude = F.least(F.abs(band), F.abs(band + 1)) * (
            self.metres / EARTH_RADIUS_METRES
        )
        num_sectors = F.ceil(
            F.cos(min_abs_latitude) * (360 * METRES_PER_DEGREE / self.metres)
        )
        return F.greatest(num_sectors, F.lit(1))

    @staticmethod
    def _sector_at(longitude: Column, num_sectors: Column) -> Column:
        return F.floor((longitude + 180) / 360 * num_sectors)

    @staticmethod
    def _cell_id(band: Column, sector: Column, num_sectors: Column) -> Column:
        return band * 2**32 + F.pmod(sector, num_sectors)


class NestedGrid(MetricGrid):
    """A two-level grid in which each cell lies within one coarser cell, called a block."""

    @property
    def blocks(self) -> MetricGrid:
        return MetricGrid(self.metres * BLOCK_CELLS)

    def block_of(self, cell: Column) -> Column:
        """Return the ID of the parent cell in ``blocks`` that contains ``cell``."""
        band = F.shiftright(cell, 32)
        sector = F.pmod(cell, F.lit(2**32))
        return F.floor(band / BLOCK_CELLS) * 2**32 + F.floor(sector / BLOCK_CELLS)

    def _sectors_in(self, band: Column) -> Column:
        return self.blocks._sectors_in(F.floor(band / BLOCK_CELLS)) * BLOCK_CELLS


def find_previous_nearby_event(
    events_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    radius: float,
    lookback: timedelta,
) -> DataFrame:
    """For each event, find the latest earlier event with the same keys within ``radius`` metres.

    ``order`` must uniquely identify an event and start with its timestamp column. A match is at
    most ``lookback`` older. The result has ``event`` and ``match`` structs, each containing the
    order columns and coordinates.

    Cells are sized so that any two events in one cell are within ``radius``. A match is therefore
    never older than the previous event in the same cell, so each event only needs to be paired with
    the next event in each neighbouring cell. This yields about 15 candidate pairs per event,
    regardless of density.

    Candidates are generated after the shuffle, which only replicates an event to the blocks and
    periods within its range (usually one). For blocks too large for one task, the candidates are
    shuffled instead. ``events_df`` is read more than once and should be materialized.
    """
    grid = NestedGrid(0.7 * radius)
    time_col = order[0]
    block_keys = ["_block", "_period", *keys]
    event = F.struct(*order, *POINT)
    periods = _candidate_periods(time_col, lookback)
    origin_cell = F.when(F.col("_period") == periods[0], grid.cell())
    is_recent = elapsed_micros(f"match.{time_col}", f"event.{time_col}") <= to_micros(
        lookback
    )
    is_near = great_circle_distance_metres("event", "match") <= radius

    def find_pairs(
        rows: DataFrame, may_match: Column, gathered: bool
    ) -> PartitionedSequences:
        flagged_df = rows.withColumns({"_home": origin_cell, "_may_match": may_match})
        candidates_df = (
            grid.spread(flagged_df, radius, "_cell")
            .filter("_may_match OR _cell = _home")
            .filter(grid.block_of(F.col("_cell")) == F.col("_block"))
            .select(
                *block_keys,
                "_cell",
                *order,
                *POINT,
                F.expr("_cell = _home AS _is_home"),
            )
        )
        return (
            PartitionedSequences.of(
                candidates_df, ["_cell", *block_keys], order, gathered=gathered
            )
            .with_next("event", F.when(F.col("_is_home"), event))
            .transform(
                lambda df: df.withColumn("match", event).filter(is_recent & is_near)
            )
        )

    def search_by_block(rows: DataFrame) -> DataFrame:
        # By default, Spark would size partitions by the events rather than the exploded candidates.
        # Doubling the partition count leaves room for each candidate's block and period columns.
        num_partitions = 2 * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # An event can only be a match in this block if another follows it within the lookback.
        next_time = F.lead(time_col).over(
            Window.partitionBy(*block_keys).orderBy(*order)
        )
        has_successor = elapsed_micros(time_col, next_time) <= to_micros(lookback)
        # Each event's pairs are contiguous and sorted, so the last pair contains its match.
        return (
            find_pairs(
                rows.repartition(num_partitions, *block_keys),
                has_successor,
                gathered=True,
            )
            .with_next("_next_event", F.col("event"))
            .rows.filter(is_distinct_from("event", "_next_event"))
            .select("event", "match")
        )

    def search_by_cell(rows: DataFrame) -> DataFrame:
        pairs_df = find_pairs(rows, F.lit(True), gathered=False).rows
        return pairs_df.groupBy("event").agg(F.max("match").alias("match"))

    event_periods_df = events_df.select(
        *keys, *order, *POINT, F.explode(periods).alias("_period")
    )
    replicated_df = grid.blocks.spread(event_periods_df, radius, "_block")
    hot_keys = find_hot_keys(replicated_df, block_keys)
    if hot_keys is None:
        return search_by_block(replicated_df)
    return search_by_block(replicated_df.filter(~hot_keys.holds)).union(
        search_by_cell(replicated_df.filter(hot_keys.holds))
    )


def _candidate_periods(time_col: str, lookback: timedelta) -> Column:
    """Return an array of the event's period, plus the next if it starts within ``lookback``."""
    period_micros = max(PERIOD_LOOKBACKS * to_micros(lookback), 1)
    start = f"unix_micros(`{time_col}`)"
    return F.expr(
        f"sequence({start} div {period_micros}, ({start} + {to_micros(lookback)}) div {period_micros})"
    )


def find_nearest_value(
    points_df: DataFrame, candidates_df: DataFrame, value: str, radius: int
) -> DataFrame:
    """Return the nearest candidate's ``value`` and ``metres_away`` for each distinct point.

    Distances are rounded to whole metres, and ties are broken by the smallest value. Points with no
    candidate within ``radius`` are dropped.

    While any cell is too dense, the search refines the grid to a quarter of the cell width and
    prunes cells that cannot contain a point's nearest neighbour.
    """
    max_distance = radius + 0.5
    grid = MetricGrid(max_distance)
    point = F.struct(*POINT)
    cell_cols = ["_cell_0"]
    sites_df = candidates_df.groupBy(*POINT).agg(F.min(value).alias(value))
    sites_df = checkpoint(sites_df.withColumn(cell_cols[0], grid.cell())).withColumn(
        "_site", point
    )
    search_cells_df = grid.spread(
        points_df.select(*POINT).distinct(), max_distance, cell_cols[0]
    )

    while grid.metres > MIN_CELL_METRES and _has_dense_cell(sites_df, cell_cols):
        grid = MetricGrid(grid.metres / 4)
        subcell_col = f"_cell_{len(cell_cols)}"
        sites_df = sites_df.withColumn(subcell_col, grid.cell())
        representatives_df = checkpoint(
            sites_df.groupBy(*cell_cols, subcell_col).agg(F.min("_site").alias("_site"))
        )
        distance = F.col("_distance")
        # A candidate up to a metre further away than the nearest can still tie after rounding.
        upper_bound = F.least(
            F.min(distance).over(Window.partitionBy(*POINT)) + 1, F.lit(max_distance)
        )
        search_cells_df = checkpoint(
            lookup_join(search_cells_df, representatives_df, cell_cols)
            .withColumn("_distance", great_circle_distance_metres(point, "_site"))
            .withColumn("_promising", distance - grid.diagonal <= upper_bound)
            .filter("_promising")
            .select(*POINT, *cell_cols, subcell_col)
        )
        cell_cols.append(subcell_col)

    metres = F.round(great_circle_distance_metres(point, "_site")).cast("long")
    return (
        lookup_join(search_cells_df, sites_df.drop(*POINT), cell_cols)
        .groupBy(*POINT)
        .agg(F.min(F.struct(metres.alias("metres_away"), value)).alias("nearest"))
        .select(*POINT, "nearest.*")
        .filter(F.col("metres_away") <= radius)
    )


def _has_dense_cell(sites_df: DataFrame, cell_cols: Sequence[str]) -> bool:
    return (
        not sites_df.groupBy(*cell_cols)
        .count()
        .filter(F.col("count") > CROWDED_CELL)
        .isEmpty()
    )
