"""Exact similarity join of Voronoi region members with the probe points in each region's window.

Each region is partitioned into tiles of bounded size, and each tile is partitioned recursively:
some members become pivots, the rest are assigned to their nearest pivot, and the probe points
(``visitors``) search only the regions that the triangle inequality cannot prune.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.sources.scratch import materialize

# Approximate limits on the number of shingles and sets on each side of a tile.
TILE_SHINGLES = 500_000
TILE_SETS = 1_000

PIVOTS_PER_SPLIT = 8

# Tolerance added to windows so that floating-point rounding never drops a matching pair.
ROUNDING = 1e-9

_TILE = ["pivot", "row", "column"]


class Point(NamedTuple):
    """A shingle set in a tile. ``bits`` is a bitset of the shingles it shares within that tile."""

    name: int
    size: int
    bits: int

    def overlap(self, other: Point) -> tuple[int, int]:
        """Return the intersection and union sizes."""
        intersection_size = (self.bits & other.bits).bit_count()
        return intersection_size, self.size + other.size - intersection_size

    def distance(self, other: Point) -> float:
        """Return the Jaccard distance."""
        intersection_size, union_size = self.overlap(other)
        return 1 - intersection_size / union_size


def join_regions(
    members: DataFrame,
    visitors: DataFrame,
    points: DataFrame,
    percent: int,
    *,
    every_link: bool,
) -> DataFrame:
    """Match probes to members of the same region, returning ``point``, ``partner``, ``similarity``.

    Args:
        members: Each ``point`` with its region's ``pivot`` and its ``similarity`` to that pivot.
        visitors: The probe points to find matches for, with the same columns as ``members``.
        points: The ``size`` and the ``shared`` shingles of each ``point``.
        percent: Minimum Jaccard similarity for a match, as a percentage.
        every_link: If false, each probe stops searching a tile after its first match.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        matches = list(_join_tile(*_read_tile(tile), percent, every_link))
        schema = [
            ("point", pa.int64()),
            ("partner", pa.int64()),
            ("similarity", pa.float64()),
        ]
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(schema)))

    grouped_tiles = _build_tiles(members, visitors, points, percent).groupBy(*_TILE)
    return grouped_tiles.applyInArrow(
        join_tile, "point long, partner long, similarity double"
    )


def linked_visitors(
    members: DataFrame, visitors: DataFrame, points: DataFrame, percent: int
) -> DataFrame:
    """Return each probe ``point`` that matches a member, with the region's pivot as ``partner``.

    See ``join_regions`` for the arguments. Only built-in functions are used, so tiles are not
    partitioned further: a semi join compares each probe with the members that the region's pivot
    cannot prune, stopping at the first match.
    """
    tiles_df = materialize(_build_tiles(members, visitors, points, percent))
    probes_df = tiles_df.where("visits").alias("one")
    members_df = tiles_df.where("NOT visits").alias("other")
    scaled_min_overlap = percent * (F.col("one.size") + F.col("other.size"))
    shingle_cols = "one.shared", "other.shared"
    conditions = [
        *(F.col(f"one.{name}") == F.col(f"other.{name}") for name in _TILE),
        F.col("other.similarity") - F.col("one.similarity")
        <= (100 - percent) / 100 + ROUNDING,
        (100 + percent) * F.least(*map(F.size, shingle_cols)).cast("long")
        >= scaled_min_overlap,
        (100 + percent) * F.size(F.array_intersect(*shingle_cols)).cast("long")
        >= scaled_min_overlap,
    ]
    return probes_df.join(members_df, conditions, "semi").select(
        "point", F.col("pivot").alias("partner")
    )


def _build_tiles(
    members: DataFrame, visitors: DataFrame, points: DataFrame, percent: int
) -> DataFrame:
    """Assign sets to tiles, with their ``similarity`` to the pivot and ``visits`` true for probes."""
    max_distance = (100 - percent) / 100 + ROUNDING
    region_bounds_df = materialize(
        members.groupBy("pivot").agg(F.min("similarity").alias("rim"))
    )
    probes_df = visitors.join(region_bounds_df, "pivot").where(
        F.col("similarity") >= F.col("rim") - max_distance
    )
    assignments_df = members.select(
        "pivot", "point", "similarity", F.lit(False).alias("visits")
    ).union(probes_df.select("pivot", "point", "similarity", F.lit(True)))
    assignments_df = materialize(
        assignments_df.join(points.select("point", "size"), "point")
    )

    is_probe = F.col("visits")
    tile_fraction = F.least(
        F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / TILE_SETS)), F.lit(1)
    )
    grid_sizes_df = assignments_df.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(~is_probe, tile_fraction))).alias("rows"),
        F.ceil(F.sum(F.when(is_probe, tile_fraction))).alias("columns"),
    )

    def explode_tile_indices(count_col: str, is_partitioned_side: Column) -> Column:
        assigned_index = F.array(F.pmod("point", count_col))
        all_indices = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(is_partitioned_side, assigned_index).otherwise(all_indices)
        )

    return (
        assignments_df.join(materialize(grid_sizes_df.where("columns > 0")), "pivot")
        .join(points.select("point", "shared"), "point")
        .withColumn("row", explode_tile_indices("rows", ~is_probe))
        .withColumn("column", explode_tile_indices("columns", is_probe))
    )


def _read_tile(tile: pa.Table) -> tuple[list[Point], list[Point]]:
    """Return a tile's members and probes, each sorted by point id, which is a hash."""
    tile = tile.sort_by("point")
    shingles = pc.list_flatten(tile["shared"]).to_numpy()
    _, inverse_indices, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    # Shingles that occur in only one set of the tile map to bit 0, which is shifted out below.
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1), 0)[inverse_indices]
    end_offsets = np.cumsum(pc.list_value_length(tile["shared"]).to_numpy())

    members, probes = [], []
    rows = tile.select(["point", "size", "visits"]).to_pylist()
    for row, row_bit_positions in zip(
        rows, np.split(bit_positions, end_offsets[:-1]), strict=True
    ):
        packed = np.packbits(np.bincount(row_bit_positions) > 0, bitorder="little")
        point = Point(
            row["point"], row["size"], int.from_bytes(packed.tobytes(), "little") >> 1
        )
        (probes if row["visits"] else members).append(point)
    return members, probes


def _join_tile(
    members: list[Point], visitors: list[Point], percent: int, every_link: bool
) -> Iterator[tuple[int, int, float]]:
    max_distance = (100 - percent) / 100 + ROUNDING
    matched_ids: set[int] = set()
    stack = [(members, visitors)]
    while stack:
        members, visitors = stack.pop()
        pivots = members[:PIVOTS_PER_SPLIT]
        regions, radii = _voronoi_partition(pivots, members[PIVOTS_PER_SPLIT:])
        probes_by_region: list[list[Point]] = [[] for _ in pivots]
        for probe in visitors:
            if probe.name in matched_ids:
                continue
            distances = []
            for pivot in pivots:
                intersection_size, union_size = probe.overlap(pivot)
                distances.append(1 - intersection_size / union_size)
                if (
                    100 * intersection_size >= percent * union_size
                    and probe.name != pivot.name
                ):
                    yield probe.name, pivot.name, intersection_size / union_size
                    if not every_link:
                        matched_ids.add(probe.name)
                        break
            else:
                bisector_bound = min(distances) + 2 * max_distance
                for distance, radius, region_probes in zip(
                    distances, radii, probes_by_region, strict=True
                ):
                    if distance <= min(radius + max_distance, bisector_bound):
                        region_probes.append(probe)
        stack += filter(all, zip(regions, probes_by_region, strict=True))


def _voronoi_partition(
    pivots: list[Point], points: list[Point]
) -> tuple[list[list[Point]], list[float]]:
    """Assign each point to its nearest pivot, and return the regions and their covering radii."""
    regions: list[list[Point]] = [[] for _ in pivots]
    radii = [0.0] * len(pivots)
    for point in points:
        distance, nearest_index = min(
            (point.distance(pivot), index) for index, pivot in enumerate(pivots)
        )
        regions[nearest_index].append(point)
        radii[nearest_index] = max(radii[nearest_index], distance)
    return regions, radii
