"""Radius counts and nearest-neighbour search without an all-pairs comparison.

Points with the same coordinates are deduplicated into one site. Space is divided into cubic cells,
and each site probes the cells that intersect its radius. Sparse cells are searched by brute force.
A dense cell is counted in bulk if it lies inside the radius, and is subdivided into eight octree
children only if it crosses the radius boundary or may contain the nearest neighbour.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    struct,
    when,
)

from lakeworks.functions.geo import (
    chord_to_arc_metres,
    to_cartesian,
    arc_to_chord_metres,
)
from lakeworks.functions.integers import floor_divide
from lakeworks.operators.joins import LookupTable
from lakeworks.operators.numbering import add_row_number
from lakeworks.operators.ranking import top_n_per_group
from lakeworks.session import get_shuffle_partitions
from lakeworks.workspace import materialize

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_SITE_COLUMNS = ["lat", "lon"]
# Safety margin against floating-point error when accepting or pruning a whole cell.
_MARGIN_METRES = 0.001
# Exceeds any point's row number, but leaves room in a bigint for any distance on Earth.
_POINT_NUMBER_LIMIT = 2**38


def neighbours_within(
    points: DataFrame, radius_metres: int, max_sites_per_cell: int = 256
) -> DataFrame:
    """Find each point's neighbour count and nearest neighbour within the radius.

    ``points`` must have a unique ``id``, plus ``lat`` and ``lon``. Distances are great-circle
    distances rounded to whole metres. ``nearby`` counts the other points within the radius.
    ``nearest_id`` is the closest of them, with ties broken by smallest id, and ``distance_m`` is
    its distance; both are null if there is none. A cell with more than ``max_sites_per_cell`` sites
    is treated as dense, which affects performance but never the result.
    """
    # Row numbers in id order let all comparisons run in Spark's fast hash aggregation.
    points = add_row_number(points.select("id", *_SITE_COLUMNS), ["id"], "number")
    sites = points.groupBy(*_SITE_COLUMNS).agg(
        F.min("number").alias("number"), count("*").alias("points")
    )
    level_results = _search_octree(
        sites.withColumns(to_cartesian(*_SITE_COLUMNS)),
        radius_metres,
        max_sites_per_cell,
    )
    first_two_points = top_n_per_group(
        points, _SITE_COLUMNS, [asc("number")], 2
    ).select(*_SITE_COLUMNS, "number")
    site_stats = (
        reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            level_results,
            first_two_points,
        )
        .groupBy(*_SITE_COLUMNS)
        .agg(
            (F.sum("points") - 1).alias("nearby"),
            F.min("candidate").alias("candidate"),
            F.min("number").alias("first"),
            F.max("number").alias("second"),
        )
    )
    colocated_number = coalesce(nullif("first", "number"), nullif("second", "number"))
    best_candidate = least("candidate", _pack_candidate(lit(0), colocated_number))
    neighbours = LookupTable(materialize(site_stats), _SITE_COLUMNS).join(points)
    neighbours = neighbours.select(
        "id",
        "nearby",
        (best_candidate % _POINT_NUMBER_LIMIT).alias("number"),
        floor_divide(best_candidate, _POINT_NUMBER_LIMIT)
        .cast("int")
        .alias("distance_m"),
    )
    id_lookup = LookupTable(points.selectExpr("number", "id AS nearest_id"), ["number"])
    return id_lookup.join(neighbours).select("id", "nearby", "nearest_id", "distance_m")


def _pack_candidate(distance_metres: Column, point_number: Column) -> Column:
    """Pack a distance and a point number into one value that sorts by distance, then number."""
    return distance_metres * _POINT_NUMBER_LIMIT + point_number


def _search_octree(
    sites: DataFrame, radius_metres: int, max_sites_per_cell: int
) -> Iterator[DataFrame]:
    """Yield each site's partial ``points`` counts and ``candidate`` neighbours, level by level."""
    # The chord length below which the great-circle distance still rounds to at most the radius.
    max_chord = arc_to_chord_metres(radius_metres + 0.5)
    search_radius = max_chord + _MARGIN_METRES
    root_cell_size = 2 * search_radius
    # Use a fixed partition count because sites are small in bytes but expensive to search from.
    query_sites = sites.repartition(
        get_shuffle_partitions(sites.sparkSession), *_SITE_COLUMNS
    )
    probes = query_sites.select(*_SITE_COLUMNS, *_AXES, lit(False).alias("counted"))
    for axis, cell_col in zip(_AXES, _CELL_COLUMNS):
        low, high = (
            floor((col(axis) + offset) / root_cell_size)
            for offset in (-search_radius, search_radius)
        )
        probes = probes.withColumn(cell_col, explode(sequence(low, high)))

    for level in itertools.count():
        cell_size = root_cell_size / 2**level
        sites = sites.withColumns(
            {c: floor(col(a) / cell_size) for a, c in zip(_AXES, _CELL_COLUMNS)}
        )
        dense_cells = _find_dense_cells(sites, max_sites_per_cell).filter(
            lit(cell_size > _MARGIN_METRES)
        )
        if dense_cells.isEmpty():
            yield _search_sparse_cells(probes, sites, max_chord)
            return
        dense_cells = LookupTable(materialize(dense_cells), _CELL_COLUMNS)
        yield _search_sparse_cells(probes, dense_cells.join(sites, "anti"), max_chord)
        matches = materialize(
            _with_distance_bounds(dense_cells.join(probes, "inner")).filter(
                col("near") <= search_radius
            )
        )
        matches = matches.withColumn("inside", col("far") < max_chord - _MARGIN_METRES)
        yield matches.filter("inside AND NOT counted").select(*_SITE_COLUMNS, "points")
        probes = _probe_child_cells(matches)
        sites = materialize(dense_cells.join(sites, "semi"))


def _find_dense_cells(sites: DataFrame, max_sites_per_cell: int) -> DataFrame:
    """Return the dense cells with the count and bounding box of their points."""
    return (
        sites.groupBy(*_CELL_COLUMNS)
        .agg(
            count("*").alias("sites"),
            F.sum("points").alias("points"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        .filter(col("sites") > max_sites_per_cell)
    )


def _search_sparse_cells(
    probes: DataFrame, sites: DataFrame, max_chord: float
) -> DataFrame:
    """Compare each probe with every site in its cell, which must be sparse."""
    members = collect_list(struct("number", "points", *_SITE_COLUMNS, *_AXES)).alias(
        "members"
    )
    matches = LookupTable(
        materialize(sites.groupBy(*_CELL_COLUMNS).agg(members)), _CELL_COLUMNS
    ).join(probes, "inner")
    chord = sqrt(
        expr(" + ".join(f"({a} - other.{a}) * ({a} - other.{a})" for a in _AXES))
    )
    candidate = _pack_candidate(
        floor(chord_to_arc_metres(chord) + 0.5), col("other.number")
    )
    is_other_site = expr("lat != other.lat OR lon != other.lon")
    return (
        matches.withColumn("other", explode("members"))
        .filter(chord < max_chord)
        .groupBy(*_SITE_COLUMNS)
        .agg(
            F.sum(when(~col("counted"), col("other.points"))).alias("points"),
            F.min(when(is_other_site, candidate)).alias("candidate"),
        )
    )


def _with_distance_bounds(matches: DataFrame) -> DataFrame:
    """Add each probe's min (``near``) and max (``far``) Euclidean distance to the bounding box."""
    near_squared = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
    )
    far_squared = " + ".join(
        f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
    )
    passthrough_cols = [*_SITE_COLUMNS, *_AXES, *_CELL_COLUMNS, "counted", "points"]
    return matches.selectExpr(
        *passthrough_cols,
        f"sqrt({near_squared}) AS near",
        f"sqrt({far_squared}) AS far",
    )


def _probe_child_cells(matches: DataFrame) -> DataFrame:
    """Expand probes into the eight children of each dense cell that cannot be pruned."""
    # Any dense cell's ``far`` distance is an upper bound on the distance to the nearest other
    # site. A site up to a metre beyond that bound can still tie after rounding.
    nearest_upper_bound = F.min("far").over(Window.partitionBy(*_SITE_COLUMNS)) + 2
    probes = (
        matches.withColumn("nearest_at_most", nearest_upper_bound)
        .filter("NOT inside OR near <= nearest_at_most")
        .select(*_SITE_COLUMNS, *_AXES, *_CELL_COLUMNS, col("inside").alias("counted"))
    )
    for cell_col in _CELL_COLUMNS:
        child_indices = array(col(cell_col) * 2, col(cell_col) * 2 + 1)
        probes = probes.withColumn(cell_col, explode(child_indices))
    return probes
