"""Single-linkage clustering of nearby stations into sites.

Stations are assigned to a 3D grid with cells small enough that all stations in a cell are linked.
Only links between cells remain to be found, and one station pair is enough for each. Cells are
compared by bounding box and one representative station. If that is inconclusive, sparse cells
are compared pairwise and dense cells are subdivided to avoid a quadratic join.
"""

import math
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from windvane.functions import geo
from windvane.operators.components import label_groups
from windvane.operators.keyed import join_lookup
from windvane.operators.neighbours import get_station_positions
from windvane.schemas import STATION_COL
from windvane.session import checkpoint

# Two cells are compared point by point if that takes no more than this many comparisons.
MAX_DIRECT_COMPARISONS = 4_096
# After this many subdivisions a cell is as small as the rounding error of its coordinates.
_MAX_GRID_LEVEL = 40


def _compute_grid_cell(cell_size_km: float, level: int = 0) -> Column:
    """Return the x, y and z indices of the cell containing ``point`` at subdivision ``level``."""
    return array(
        *(floor(col("point")[axis] / cell_size_km * 2**level) for axis in "xyz")
    )


def _explode_cell_offsets(
    cell: Column, offsets: list[tuple[int, ...]], scale: int = 1
) -> Column:
    """Generate one row per offset, with the indices ``cell * scale + offset``."""
    offset_array = lit([list(offset) for offset in offsets])
    return explode(
        transform(
            offset_array,
            lambda offset: array(*(cell[i] * scale + offset[i] for i in range(3))),
        )
    )


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Compute a ``box`` per cell with its point count, a representative point and its bounds."""
    point = col("point")
    box = struct(
        F.count("*").alias("size"),
        F.min(point).alias("member"),
        array(*(F.min(point[axis]) for axis in "xyz")).alias("low"),
        array(*(F.max(point[axis]) for axis in "xyz")).alias("high"),
    )
    return checkpoint(points.groupBy("cube").agg(box.alias("box")))


def _classify_box_pairs(
    pairs: DataFrame, max_chord_km: float, direct_limit: float
) -> DataFrame:
    """Drop box pairs that are too far apart and label the rest with their ``next`` action."""
    a, b = col("box_a"), col("box_b")
    gaps = (
        greatest(a["low"][i] - b["high"][i], b["low"][i] - a["high"][i], lit(0.0))
        for i in range(3)
    )
    action = (
        when(geo.euclidean_km(a["member"], b["member"]) <= max_chord_km, "link")
        .when(a["size"].cast("double") * b["size"] <= direct_limit, "compare")
        .otherwise("halve")
    )
    nearby_pairs = pairs.filter(geo.vector_length(*gaps) <= max_chord_km)
    return checkpoint(
        nearby_pairs.select("a", "b", "cube_a", "cube_b", action.alias("next"))
    )


def _get_confirmed_links(
    pairs: DataFrame, points: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return the links between top-level cells ``a`` and ``b`` confirmed by the given pairs."""
    point_links = (
        pairs.filter(col("next") == "compare")
        .join(points.toDF("point_a", "cube_a"), "cube_a")
        .join(points.toDF("point_b", "cube_b"), "cube_b")
        .filter(geo.euclidean_km(col("point_a"), col("point_b")) <= max_chord_km)
    )
    box_links = pairs.filter(col("next") == "link")
    return box_links.select("a", "b").union(point_links.select("a", "b")).distinct()


def _find_cell_links(
    points: DataFrame, cell_size_km: float, max_chord_km: float, direct_limit: int
) -> DataFrame:
    """Find cell pairs ``a``, ``b`` that contain points within ``max_chord_km`` of each other."""
    points = points.withColumn("cube", _compute_grid_cell(cell_size_km))
    boxes = _compute_bounding_boxes(points)
    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    candidates = (
        boxes.toDF("cube_a", "box_a")
        .withColumn("cube_b", _explode_cell_offsets(col("cube_a"), forward_offsets))
        .join(boxes.toDF("cube_b", "box_b"), "cube_b")
        .withColumns({"a": col("cube_a"), "b": col("cube_b")})
    )
    child_offsets = list(product((0, 1), repeat=3))
    links_by_level = []
    for level in count(1):
        pairs = _classify_box_pairs(
            candidates,
            max_chord_km,
            direct_limit if level < _MAX_GRID_LEVEL else math.inf,
        )
        links_by_level.append(_get_confirmed_links(pairs, points, max_chord_km))
        dense_pairs = pairs.filter(col("next") == "halve").drop("next")
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, links_by_level)

        links_by_level[-1] = checkpoint(links_by_level[-1])
        candidates = dense_pairs.join(links_by_level[-1], ["a", "b"], "left_anti")
        unresolved_cells = candidates.select(
            explode(array("cube_a", "cube_b")).alias("cube")
        )
        points = join_lookup(
            points, unresolved_cells.distinct(), "cube", how="left_semi"
        )
        points = checkpoint(
            points.withColumn("cube", _compute_grid_cell(cell_size_km, level))
        )
        boxes = _compute_bounding_boxes(points)
        for side in "ab":
            cell_col = f"cube_{side}"
            candidates = candidates.withColumn(
                cell_col, _explode_cell_offsets(col(cell_col), child_offsets, scale=2)
            )
            candidates = candidates.join(boxes.toDF(cell_col, f"box_{side}"), cell_col)


def group_into_sites(
    stations: DataFrame,
    max_distance_km: float = 1.0,
    direct_limit: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Cluster stations into sites, each identified by its lowest station id.

    A station without a valid position forms its own site.
    """
    max_chord_km = geo.arc_to_chord_km(max_distance_km)
    # A cell's diagonal is just under the distance threshold, which is less than two cell widths.
    cell_size_km = max_chord_km / 1.75
    positions = get_station_positions(stations).withColumn(
        "point", geo.to_cartesian(col("position"))
    )
    links = _find_cell_links(
        positions.select("point").distinct(), cell_size_km, max_chord_km, direct_limit
    )
    members = positions.select(
        col(STATION_COL).alias("member"), _compute_grid_cell(cell_size_km).alias("node")
    )
    without_position = stations.filter(~coalesce(geo.has_valid_position(), lit(False)))
    return (
        label_groups(members, links)
        .union(without_position.select(STATION_COL, STATION_COL, lit(1).cast("long")))
        .toDF(STATION_COL, "site_id", "site_size")
    )
