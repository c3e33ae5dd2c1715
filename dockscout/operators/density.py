"""Exact density-based clustering (DBSCAN, Ester et al., 1996) without enumerating all neighbor pairs.

Point density grows with the number of trips, so the number of neighbor pairs is quadratic in the data size. To avoid
that, points with identical coordinates are deduplicated into one weighted location (``spot``), locations are bucketed
into grid cells, and range queries are evaluated on whole cells first: a cell pair is fully in range, out of range, or
ambiguous. Only cells whose result depends on an ambiguous pair are subdivided (Gan and Tao, 2015). Pairs of fine cells
far outnumber the locations, so joins subdivide cells only while they are too large for one task. Each location is then
shuffled to the few tiles that query it, and the remaining comparisons run locally within a task.

Locations are projected onto a 3D sphere, scaled so that "in range" means a Euclidean distance of at most 1. Locations
and cells are identified by their minimum point ID. The ``team`` column identifies a group of locations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockscout.functions.geodesy import EARTH_RADIUS_MILES
from dockscout.kernels.reach import settle_doubts
from dockscout.operators.frames import materialize_lookup, spread
from dockscout.operators.graphs import connected_components
from dockscout.session import run_in_parallel
from dockscout.storage import materialize, materialize_as_parquet

MAX_DIRECT_PAIRS = 50_000_000
# Skewed tiles are salted into blocks of about this many locations, and each pair of blocks is compared independently.
SPOTS_PER_BLOCK = 750_000
# Side length of a tile, in cells.
_TILE_CELLS = 8
# The diagonal of a top-level cell is less than 1, so all of its locations are in range of each other.
_TOP_LEVEL_CELL_SIZE = 0.577
_AXES = "xyz"
_GRID_COORD_COLUMNS = [f"at_{axis}" for axis in _AXES]


def find_density_clusters(
    points: DataFrame,
    point_id: str,
    miles: float,
    min_points: Callable[[int], int],
    direct_pairs: int = MAX_DIRECT_PAIRS,
) -> DataFrame:
    """Assign a ``point_role`` and ``cluster_id`` to each point (unique ``point_id``, ``longitude``, ``latitude``).

    A ``core`` point has at least ``min_points(number of points)`` points within ``miles``, including itself. Chains of
    neighboring core points form a cluster labeled with their minimum ID. A ``border`` point takes the minimum cluster
    ID among its core neighbors, and all other points are ``noise``. If at most ``direct_pairs`` location pairs are
    ambiguous, they are compared directly, regardless of how dense their cells are.
    """
    points = materialize(points.select(point_id, "longitude", "latitude"))
    scale = f"{0.5 / math.sin(miles / EARTH_RADIUS_MILES / 2)}d"
    locations = materialize(
        points.groupBy("longitude", "latitude")
        .agg(F.min(point_id).alias("spot"), F.count("*").alias("weight"))
        .selectExpr(
            "*",
            f"{scale} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
            f"{scale} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
            f"{scale} * sin(radians(latitude)) AS z",
            "0L AS team",
        )
    )
    core_ids = _find_reachable_groups(
        locations, locations, min_points(points.count()), direct_pairs
    ).selectExpr("spot", "true AS is_core")
    locations = materialize(locations.join(core_ids, "spot", "left"))

    gridded_cores = _with_grid_coords(locations.where("is_core").drop("team"), level=0)
    cell_groups = _precluster_core_cells(gridded_cores)
    cores = materialize(
        gridded_cores.join(materialize_lookup(cell_groups), _GRID_COORD_COLUMNS).select(
            "spot", "weight", "team", *_AXES
        )
    )

    def merge_core_groups() -> DataFrame:
        links = (
            _find_reachable_groups(cores, cores, 1, direct_pairs, per_team=True)
            .toDF("source", "target")
            .distinct()
        )
        return materialize_lookup(
            connected_components(
                cell_groups.selectExpr("team", "team AS node").distinct(), links
            )
        )

    def find_borders() -> DataFrame:
        return materialize(
            _find_reachable_groups(
                locations.where("is_core IS NULL"), cores, 1, direct_pairs
            )
        )

    clusters, borders = run_in_parallel(
        points.sparkSession, merge_core_groups, find_borders
    )
    members = cores.select("spot", "team").unionByName(borders).join(clusters, "team")
    labeled_locations = locations.join(
        members.groupBy("spot").agg(F.min("component").alias("cluster_id")),
        "spot",
        "left",
    )
    role_sql = "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS point_role"
    label_lookup = materialize_lookup(
        labeled_locations.selectExpr("longitude", "latitude", role_sql, "cluster_id")
    )
    return points.join(label_lookup, ["longitude", "latitude"]).select(
        point_id, "point_role", "cluster_id"
    )


def _with_grid_coords(locations: DataFrame, level: int) -> DataFrame:
    """Add each location's grid coordinates at ``level``. Each level divides the cell side length by four."""
    cell_size = _TOP_LEVEL_CELL_SIZE / 4**level
    return locations.withColumns(
        {f"at_{axis}": F.expr(f"floor({axis} / {cell_size}d)") for axis in _AXES}
    )


def _precluster_core_cells(gridded_cores: DataFrame) -> DataFrame:
    """Assign a group (``team``) to each top-level core cell, connecting cells whose minimum-ID locations are in range.

    This connects the dense interior of a cluster using one location per cell, leaving ambiguity only at its boundary.
    """
    coord_aggs = [F.min_by(axis, "spot").alias(axis) for axis in _AXES]
    representatives = gridded_cores.groupBy(*_GRID_COORD_COLUMNS).agg(
        F.min("spot").alias("spot"), *coord_aggs
    )
    representatives = representatives.selectExpr("*", "1L AS weight", "0L AS team")
    a, b = _GridLevel.of_both(representatives, representatives, level=0)
    links = (
        _pair_nearby_cells(a.boxes, b.boxes)
        .where("a_cell < b_cell")
        .selectExpr("a_cell AS source", "b_cell AS target")
    )
    components = connected_components(
        a.boxes.selectExpr(*_GRID_COORD_COLUMNS, "a_cell AS node"), links
    )
    return components.selectExpr(*_GRID_COORD_COLUMNS, "component AS team")


class _GridLevel(NamedTuple):
    """Locations and their per-cell bounding ``boxes`` at one grid level, with box columns prefixed ``a_`` or ``b_``."""

    side: str
    spots: DataFrame
    boxes: DataFrame

    @classmethod
    def of(cls, locations: DataFrame, level: int, side: str) -> _GridLevel:
        gridded = _with_grid_coords(
            locations if level else locations.withColumn("parent", F.lit(0)), level
        )
        boxes = gridded.groupBy(
            *_GRID_COORD_COLUMNS,
            *(F.col(name).alias(f"{side}_{name}") for name in ("team", "parent")),
        ).agg(
            F.min("spot").alias(f"{side}_cell"),
            F.count("*").alias(f"{side}_spots"),
            F.sum("weight").alias(f"{side}_weight"),
            *(
                F.expr(f"{bound}({axis}) AS {side}_{bound}_{axis}")
                for bound in ("min", "max")
                for axis in _AXES
            ),
        )
        return cls(side, gridded, materialize(boxes))

    @classmethod
    def of_both(
        cls, queries: DataFrame, candidates: DataFrame, level: int
    ) -> list[_GridLevel]:
        """Build the grid level for both sides of a join. For a self-join, the boxes are computed only once."""
        if queries is not candidates:
            builders = partial(cls.of, queries, level, "a"), partial(
                cls.of, candidates, level, "b"
            )
            return run_in_parallel(queries.sparkSession, *builders)
        a = cls.of(queries, level, "a")
        column_mapping = {
            name: f"b{name[1:]}" for name in a.boxes.columns if name.startswith("a_")
        }
        return [a, cls("b", a.spots, a.boxes.withColumnsRenamed(column_mapping))]

    def spots_in(self, cells: DataFrame) -> DataFrame:
        """Join rows keyed by cell to the locations in those cells."""
        cell_col = f"{self.side}_cell"
        return self.spots.join(
            materialize_lookup(
                self.boxes.select(*_GRID_COORD_COLUMNS, cell_col).join(cells, cell_col)
            ),
            _GRID_COORD_COLUMNS,
        )

    def opened(self, doubts: DataFrame) -> DataFrame:
        """Return the locations in the cells of the ambiguous pairs (``doubts``), each with its cell as ``parent``."""
        cell_col = f"{self.side}_cell"
        locations = self.spots_in(doubts.select(cell_col).distinct())
        return locations.selectExpr(
            "spot", "weight", "team", *_AXES, f"{cell_col} AS parent"
        )


def _find_reachable_groups(
    queries: DataFrame,
    candidates: DataFrame,
    min_weight: int,
    direct_pairs: int,
    per_team: bool = False,
) -> DataFrame:
    """Return (``spot``, ``team``) pairs where a query location has at least ``min_weight`` of that group in range.

    With ``per_team``, return the pairs of a query group and a higher-ID candidate group for which this holds for any
    query location. Query columns are prefixed ``a_`` and candidate columns ``b_``.
    """
    query_key = "a_team" if per_team else "spot"
    results, pair_cells = [], _pair_nearby_cells
    for level in count():
        a, b = _GridLevel.of_both(queries, candidates, level)
        weight_bounds = _aggregate_neighbor_weights(
            pair_cells(a.boxes, b.boxes).where(
                "a_team < b_team" if per_team else "true"
            ),
            min_weight,
        )
        confirmed = weight_bounds.where(f"known >= {min_weight}")
        unresolved = weight_bounds.where(f"known < {min_weight}")
        results.append(
            (confirmed if per_team else a.spots_in(confirmed)).select(
                query_key, "b_team"
            )
        )
        if per_team:
            unresolved = unresolved.join(
                results[-1], [query_key, "b_team"], "left_anti"
            )

        tile_id = F.xxhash64(
            *(
                F.floor(
                    F.col(f"a_min_{axis}")
                    / (_TILE_CELLS * _TOP_LEVEL_CELL_SIZE / 4**level)
                )
                for axis in _AXES
            )
        )
        ambiguous_pairs = materialize(
            pair_cells(a.boxes.join(unresolved, "a_cell", "left_semi"), b.boxes)
            .where("NOT all_close")
            .join(unresolved, ["a_cell", "b_team"])
            .select(
                "a_cell",
                "b_cell",
                "b_team",
                "known",
                "possible",
                "a_spots",
                "b_spots",
                tile_id.alias("tile"),
            )
        )
        if _should_compare_directly(ambiguous_pairs, direct_pairs):
            results.append(
                _resolve_by_exact_distance(ambiguous_pairs, a, b, min_weight).select(
                    query_key, "b_team"
                )
            )
            return reduce(DataFrame.union, results).withColumnRenamed("b_team", "team")
        queries = a.opened(ambiguous_pairs)
        candidates = b.opened(ambiguous_pairs)
        queries = materialize_as_parquet(queries)
        candidates = materialize_as_parquet(candidates)
        pair_cells = partial(_pair_child_cells, materialize_as_parquet(ambiguous_pairs))


def _pair_nearby_cells(asking_boxes: DataFrame, other_boxes: DataFrame) -> DataFrame:
    """Pair nearby top-level cells. The join key is the cube of side 2 that contains the query box's minimum corner."""
    cube_cols = [f"cube_{axis}" for axis in _AXES]
    asking_boxes = asking_boxes.selectExpr(
        "*", *(f"floor(a_min_{axis} / 2) AS cube_{axis}" for axis in _AXES)
    )
    for axis in _AXES:
        cube_range_sql = f"sequence(floor((b_min_{axis} - {1.001 + _TOP_LEVEL_CELL_SIZE}d) / 2), floor((b_max_{axis} + 1.001d) / 2))"
        other_boxes = other_boxes.selectExpr(
            "*", f"explode({cube_range_sql}) AS cube_{axis}"
        )
    pairs = other_boxes.join(spread(asking_boxes, *cube_cols).hint("merge"), cube_cols)
    return _filter_pairs_in_range(pairs).withColumn("inherited", F.lit(0))


def _pair_child_cells(
    doubts: DataFrame, asking_boxes: DataFrame, other_boxes: DataFrame
) -> DataFrame:
    """Pair the child cells, at most 64 per parent, of the ambiguous cell pairs (``doubts``).

    ``inherited`` is the weight already known to be in range of the entire parent cell.
    """
    parent_pairs = doubts.selectExpr(
        "a_cell AS a_parent", "b_cell AS b_parent", "known AS inherited"
    )
    query_boxes = spread(asking_boxes, "a_parent").hint("merge")
    return _filter_pairs_in_range(
        parent_pairs.join(other_boxes, "b_parent").join(query_boxes, "a_parent")
    )


def _filter_pairs_in_range(pairs: DataFrame) -> DataFrame:
    """Keep the box pairs that are at least partly in range, flagging those fully in range as ``all_close``."""
    min_sq_distance = _sum_of_squares_sql(
        f"greatest(a_min_{axis} - b_max_{axis}, b_min_{axis} - a_max_{axis}, 0d)"
        for axis in _AXES
    )
    max_sq_distance = _sum_of_squares_sql(
        f"greatest(a_max_{axis} - b_min_{axis}, b_max_{axis} - a_min_{axis})"
        for axis in _AXES
    )
    return pairs.where(f"{min_sq_distance} <= 1").withColumn(
        "all_close", F.expr(f"{max_sq_distance} <= 1")
    )


def _aggregate_neighbor_weights(pairs: DataFrame, min_weight: int) -> DataFrame:
    """Compute lower (``known``) and upper (``possible``) bounds on neighbor weight per query cell and candidate group.

    Rows whose upper bound is below ``min_weight`` are dropped.
    """
    weight_bounds = pairs.groupBy("a_cell", "a_team", "b_team").agg(
        F.expr("max(inherited) + sum(if(all_close, b_weight, 0)) AS known"),
        F.expr("max(inherited) + sum(b_weight) AS possible"),
    )
    return materialize(weight_bounds.where(f"possible >= {min_weight}"))


def _should_compare_directly(doubts: DataFrame, direct_pairs: int) -> bool:
    """Return whether to compute exact distances for the ambiguous pairs instead of subdividing their cells.

    Subdividing multiplies the number of cell pairs by up to 4**4, which is not worthwhile if a typical tile fits in
    one block.
    """
    total_pairs, mean_pairs = doubts.selectExpr(
        *(f"{agg_func}(double(a_spots) * b_spots)" for agg_func in ("sum", "avg"))
    ).first()
    cells_with_halo = (_TILE_CELLS + 4) ** 2
    return (
        not total_pairs
        or total_pairs <= direct_pairs
        or math.sqrt(mean_pairs) * cells_with_halo <= SPOTS_PER_BLOCK
    )


def _resolve_by_exact_distance(
    doubts: DataFrame, a: _GridLevel, b: _GridLevel, min_weight: int
) -> DataFrame:
    """Return the query locations that reach ``min_weight`` once the remaining ambiguous pairs are compared exactly.

    The comparisons are split into blocks that are distributed across all tasks.
    """
    group_cols = ["tile", "b_team", "a_block", "b_block"]
    doubts = materialize(
        _split_into_blocks(
            _split_into_blocks(
                doubts.withColumn("b_team", F.expr("bigint(b_team)")), "a"
            ),
            "b",
        )
    )

    def replicate_to_tiles(
        grid_level: _GridLevel, side: str, other_side: str
    ) -> DataFrame:
        cell_tiles = doubts.select(
            "tile",
            "b_team",
            f"{other_side}_block",
            f"{side}_cell",
            f"{side}_before",
            f"{side}_spots",
        )
        block_id = F.expr(
            f"({side}_before + pmod(xxhash64(spot), {side}_spots)) DIV {SPOTS_PER_BLOCK}"
        )
        select_exprs = [
            f"{side == 'a'} AS asks",
            f"{side}_cell AS cell",
            "bigint(spot) AS spot",
            "bigint(team) AS team",
        ]
        locations = grid_level.spots_in(cell_tiles.distinct()).withColumn(
            f"{side}_block", block_id
        )
        return locations.selectExpr(*group_cols, *select_exprs, "weight", *_AXES)

    queries, candidates = run_in_parallel(
        doubts.sparkSession,
        partial(replicate_to_tiles, a, "a", "b"),
        partial(replicate_to_tiles, b, "b", "a"),
    )
    margin_exprs = [
        f"{min_weight} - known AS missing",
        f"possible - {min_weight} AS spare",
    ]
    pairs = doubts.selectExpr(*group_cols, "a_cell", "b_cell", *margin_exprs)
    cogrouped = (
        spread(queries.union(candidates), *group_cols)
        .groupBy(*group_cols)
        .cogroup(spread(pairs, *group_cols).groupBy(*group_cols))
    )
    partial_weights = cogrouped.applyInArrow(
        settle_doubts, "spot long, a_team long, b_team long, missing long, gained long"
    )
    by_location = partial_weights.groupBy("spot", "a_team", "b_team")
    return by_location.agg(F.expr("sum(gained) >= max(missing) AS reached")).where(
        "reached"
    )


def _split_into_blocks(doubts: DataFrame, side: str) -> DataFrame:
    """Split one side's locations in each tile into blocks, repeating each ambiguous pair for every block its cell spans.

    Cells are ordered by ascending size, so that a few skewed cells do not scatter the rest across blocks.
    """
    cell_col, count_col, offset_col = (
        f"{side}_{name}" for name in ("cell", "spots", "before")
    )
    window = Window.partitionBy("tile", "b_team").orderBy(count_col, cell_col)
    block_range_sql = f"sequence({offset_col} DIV {SPOTS_PER_BLOCK}, ({offset_col} + {count_col} - 1) DIV {SPOTS_PER_BLOCK})"
    return (
        doubts.withColumn(
            "added",
            F.when(F.lag(cell_col).over(window) == F.col(cell_col), 0).otherwise(
                F.col(count_col)
            ),
        )
        .withColumn(offset_col, F.sum("added").over(window) - F.col(count_col))
        .withColumn(f"{side}_block", F.explode(F.expr(block_range_sql)))
        .drop("added")
    )


def _sum_of_squares_sql(lengths: Iterable[str]) -> str:
    return " + ".join(f"{length} * {length}" for length in lengths)
