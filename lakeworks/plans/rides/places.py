"""Geospatial ride analytics: origin-destination flows and pickup hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    when,
)

from lakeworks.functions.geo import grid_index, is_valid_coordinate
from lakeworks.functions.times import MICROS_PER_SECOND, micros_between
from lakeworks.operators import quantiles
from lakeworks.operators.components import connected_components
from lakeworks.plans.rides.bookings import has_route
from lakeworks.workspace import materialize


def compute_zone_flows(bookings: DataFrame, zones_per_degree: int = 64) -> DataFrame:
    """Count the trips between grid zones, with the exact median of their positive durations."""
    zone_cols = {
        "from_row": grid_index("pickup_lat", zones_per_degree),
        "from_col": grid_index("pickup_lon", zones_per_degree),
        "to_row": grid_index("drop_lat", zones_per_degree),
        "to_col": grid_index("drop_lon", zones_per_degree),
    }
    duration = micros_between("pickup_timestamp", "drop_timestamp")
    trips = bookings.filter(has_route()).withColumns(zone_cols)
    trips = trips.withColumn("duration", when(duration > 0, duration))
    return (
        quantiles.frequency_distribution(trips, list(zone_cols), "duration")
        .groupBy(*zone_cols)
        .agg(
            F.sum("frequency").alias("trips"),
            (quantiles.median() / MICROS_PER_SECOND).alias("median_seconds"),
        )
    )


def find_pickup_hotspots(
    bookings: DataFrame,
    cells_per_degree: int = 256,
    min_pickups: int = 3,
    max_dense_cells: int = 10_000,
) -> DataFrame:
    """Cluster adjacent dense grid cells, including diagonal neighbours, into hotspots.

    A cell is dense if it has at least ``min_pickups`` and at least 1 / ``max_dense_cells`` of all
    pickups, which caps the number of dense cells at ``max_dense_cells``. Each hotspot is
    identified by its first cell in row-major order.
    """
    cells = materialize(
        bookings.filter(is_valid_coordinate("pickup_lat", "pickup_lon"))
        .groupBy(
            grid_index("pickup_lat", cells_per_degree).alias("cell_row"),
            grid_index("pickup_lon", cells_per_degree).alias("cell_col"),
        )
        .agg(
            count("*").alias("pickups"),
            F.min("pickup_lat").alias("min_lat"),
            F.max("pickup_lat").alias("max_lat"),
            F.min("pickup_lon").alias("min_lon"),
            F.max("pickup_lon").alias("max_lon"),
        )
    )
    total = cells.agg(F.sum("pickups")).first()[0] or 0
    # Node ids are row-major. Pad the stride so that neighbour offsets never wrap around a row.
    row_stride = 360 * cells_per_degree + 3
    dense = cells.filter(
        (col("pickups") >= min_pickups) & (col("pickups") * max_dense_cells >= total)
    )
    dense = dense.withColumn(
        "node", expr(f"bigint(cell_row) * {row_stride} + cell_col")
    )

    forward_offsets = lit([1, row_stride - 1, row_stride, row_stride + 1])
    edges = (
        dense.select(
            col("node").alias("origin"), explode(forward_offsets).alias("step")
        )
        .selectExpr("origin", "origin + step AS node")
        .join(broadcast(dense), "node", "semi")
    )
    return (
        dense.join(broadcast(connected_components(edges)), "node", "left")
        .groupBy(coalesce("component", "node").alias("hotspot"))
        .agg(
            min_by("cell_row", "node").alias("cell_row"),
            min_by("cell_col", "node").alias("cell_col"),
            count("*").alias("cells"),
            F.sum("pickups").alias("pickups"),
            F.min("min_lat").alias("min_lat"),
            F.max("max_lat").alias("max_lat"),
            F.min("min_lon").alias("min_lon"),
            F.max("max_lon").alias("max_lon"),
        )
        .drop("hotspot")
    )
