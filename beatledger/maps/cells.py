"""Grid-based heat maps. Cells are keyed by integer coordinates in fixed fractions of a degree, such as thousandths."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import POINT, to_grid_cell
from beatledger.operators.components import connected_components
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join
from beatledger.silver.cleaning import located
from beatledger.sources.scratch import materialise

CELL_COLUMNS = ("lat_cell", "lon_cell")
CELLS_PER_DEGREE = 1000

# 1D binomial kernel (offset -> weight); the 2D outer product sums to 16.
_KERNEL = {-1: 1, 0: 2, 1: 1}
# Adjacency is symmetric, so only four of the eight neighbour offsets are needed.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def count_crimes_per_cell(crimes: DataFrame) -> DataFrame:
    """Count ``crimes`` per 0.001-degree grid cell. Empty cells are omitted."""
    return count_by(located(crimes), _cell_columns(CELLS_PER_DEGREE), "crimes")


def aggregate_zoom_levels(
    crimes: DataFrame, levels: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Compute each cell's crime count and most frequent category at each zoom level (``decimals``).

    Each level is computed from the original coordinates, as double rounding would put some points in the wrong cell.
    """
    point_counts = count_by(located(crimes), [*POINT, "category"], "crimes")
    category_counts = (
        point_counts.withColumn("decimals", F.explode(F.lit(list(levels))))
        .groupBy("decimals", *_cell_columns(F.pow(10.0, "decimals")), "category")
        .agg(F.sum("crimes").alias("crimes"))
    )
    return category_counts.groupBy("decimals", *CELL_COLUMNS).agg(
        F.sum("crimes").alias("total_crimes"),
        F.min_by("category", F.struct(-F.col("crimes"), "category")).alias(
            "top_category"
        ),
        F.max("crimes").alias("top_count"),
    )


def smooth_cell_counts(cells: DataFrame) -> DataFrame:
    """Smooth the cell counts with a 3x3 binomial kernel to produce ``density``, preserving the total."""
    kernel = [
        (north, east, _KERNEL[north] * _KERNEL[east])
        for north in _KERNEL
        for east in _KERNEL
    ]
    contributions = cells.select(
        "*", _inline_constants(kernel).alias("north", "east", "weight")
    ).selectExpr(
        "lat_cell + north AS lat_cell",
        "lon_cell + east AS lon_cell",
        "if(north = 0 AND east = 0, crimes, 0) AS own",
        "crimes * weight AS weighted",
    )
    total_weight = sum(weight for _, _, weight in kernel)
    return contributions.groupBy(*CELL_COLUMNS).agg(
        F.sum("own").alias("crimes"),
        (F.sum("weighted") / total_weight).alias("density"),
    )


def hotspot_regions(cells: DataFrame, min_crimes: int = 10) -> DataFrame:
    """Group dense cells that share an edge or corner into regions, each identified by its smallest cell key."""
    dense_cells = materialise(cells.filter(F.col("crimes") >= min_crimes)).withColumn(
        "node", F.struct(*CELL_COLUMNS)
    )
    neighbours = dense_cells.select(
        "*", _inline_constants(_FORWARD_NEIGHBOUR_OFFSETS).alias("north", "east")
    ).selectExpr(
        "node AS neighbour",
        "lat_cell + north AS lat_cell",
        "lon_cell + east AS lon_cell",
    )
    components = connected_components(
        neighbours.join(dense_cells, list(CELL_COLUMNS)).select("node", "neighbour")
    )
    members = dense_cells.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    regions = members.groupBy("component").agg(
        F.count("*").alias("region_cells"), F.sum("crimes").alias("region_crimes")
    )
    region_key_exprs = [f"component.{name} AS region_{name}" for name in CELL_COLUMNS]
    return skew_aware_join(members, regions, ["component"]).selectExpr(
        *CELL_COLUMNS, "crimes", *region_key_exprs, "region_cells", "region_crimes"
    )


def _cell_columns(cells_per_degree: Column | int) -> list[Column]:
    return [
        to_grid_cell(F.col(axis), cells_per_degree).alias(name)
        for axis, name in zip(POINT, CELL_COLUMNS)
    ]


def _inline_constants(constants: Iterable[tuple[int, ...]]) -> Column:
    return F.expr(f"inline(array({', '.join(f'struct{row}' for row in constants)}))")
