"""Connected components of grid cells."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.sources.workspace import checkpoint_with_metrics

_INITIAL_TILE_WIDTH = 64
_TILE_GROWTH = 32

# Only four of a cell's eight neighbours, so that each adjacent pair is generated once.
_NEIGHBOUR_OFFSETS = "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (dx, dy)"


def connected_cells(cells: DataFrame) -> DataFrame:
    """Label each cell with its connected `component`, using 8-connectivity (sides and corners).

    `cells` has one row per integer `cell_x` and `cell_y`. Edges are resolved within small square
    tiles first. Only edges that cross a tile boundary carry over to the next, much larger tiles, so
    the number of iterations is logarithmic in the grid width, regardless of component shape.
    """
    cells, bounds = checkpoint_with_metrics(
        cells.withColumn("component", _cell_id("cell_x", "cell_y")),
        least=F.min(F.least("cell_x", "cell_y")),
        greatest=F.max(F.greatest("cell_x", "cell_y")),
    )
    if bounds["least"] is None:
        return cells
    edges = _build_adjacency_edges(cells)
    for width in _tile_widths(bounds["greatest"] - bounds["least"] + 1):
        src_tile, dst_tile = (
            _cell_id(
                *[
                    f"floor(({axis} - {bounds['least']}L) / {width})"
                    for axis in endpoint
                ]
            )
            for endpoint in (("cell_x", "cell_y"), ("to_x", "to_y"))
        )
        intra_tile_edges = edges.where(src_tile == dst_tile).select(
            src_tile.alias("tile"), "component", "neighbour"
        )
        merged = intra_tile_edges.groupBy("tile").applyInPandas(
            _merge_tile_components, "member bigint, root bigint"
        )
        roots = Lookup.computed(merged)
        cells = _relabel(cells, "component", roots)
        cross_tile_edges = _relabel(
            edges.where(src_tile != dst_tile), "component", roots
        )
        edges = _relabel(cross_tile_edges, "neighbour", roots)
    return cells


def _cell_id(x: str, y: str) -> Column:
    return F.expr(f"shiftleft(CAST({x} AS BIGINT), 32) + {y}")


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    with_offsets = cells.selectExpr("cell_x", "cell_y", "component", _NEIGHBOUR_OFFSETS)
    candidate_edges = with_offsets.selectExpr(
        "*", "cell_x + dx AS to_x", "cell_y + dy AS to_y"
    )
    occupied = cells.select(F.col("component").alias("neighbour"))
    return candidate_edges.withColumn("neighbour", _cell_id("to_x", "to_y")).join(
        occupied.hint("merge"), "neighbour", "left_semi"
    )


def _tile_widths(grid_width: int) -> list[int]:
    widths = [_INITIAL_TILE_WIDTH]
    while widths[-1] < grid_width:
        widths.append(widths[-1] * _TILE_GROWTH)
    return widths


def _merge_tile_components(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges and map each component in them to its root."""
    parent: dict[int, int] = {}

    def find_root(member: int) -> int:
        while parent.setdefault(member, member) != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member

    for edge in zip(links["component"].tolist(), links["neighbour"].tolist()):
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return pd.DataFrame(
        {"member": list(parent), "root": [find_root(member) for member in parent]}
    )


def _relabel(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    root_lookup = roots.view(lambda roots_df: roots_df.toDF(column, "_root"))
    joined = root_lookup.join(df, [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
