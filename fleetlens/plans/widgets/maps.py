"""Build the datasets for widget maps: boundaries, colour classes, grid cells and hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import rescale
from fleetlens.operators.filters import split_valid_points
from fleetlens.operators.grid import connected_cells
from fleetlens.operators.joins import add_state_code
from fleetlens.operators.quantiles import (
    TrimSide,
    quantile_class,
    quantiles,
    within_bounds,
)
from fleetlens.operators.spatial import RegionIndex
from fleetlens.plans.deliveries import WIDGET_CSV, WIDGET_FEED
from fleetlens.plans.widgets.readings import (
    CLASS_QUANTILES,
    TAIL_FRACTION,
    point_totals,
    trim_profile,
    trim_upper_tail,
)
from fleetlens.plans.widgets.states import trimmed_located_points, state_index
from fleetlens.plans.widgets.totals import (
    export_totals,
    read_exported_totals,
    region_totals,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.boundaries import ring_edges, shape_vertices, with_shape_measures
from fleetlens.sources.csv_files import feed_records
from fleetlens.sources.geojson import (
    FeatureCollections,
    geojson_bodies,
    geojson_files,
    geojson_scan,
    geojson_sink,
    ring_area_sql,
)
from fleetlens.sources.postal_codes import us_state_codes
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import checkpoint, materialize

CELLS_PER_DEGREE = 4

_CLASSIFIED_FEATURE_COLUMNS = [
    "map_file",
    "feature_no",
    "feature_id",
    "total_millions",
    "map_class",
]


def choropleth_table(
    totals_df: DataFrame, codes_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Add `total_millions`, `map_class` and the eight `class_edges` to every map feature.

    The join key, `feature_id`, is a postal code. Class edges are computed over all state totals,
    including those without a code or a feature. Features without a total get a null class.
    """
    classes_df, class_edges = _classes_by_code(totals_df, codes_df)
    classified_df = features_df.join(classes_df, "feature_id", "left")
    return classified_df.withColumn(
        "class_edges", F.lit(class_edges).cast("array<double>")
    )


def geojson_feature_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the GeoJSON map files into `map_features` and return geometry metrics per feature."""
    features_df = OutputFolder(spark, output).publish(
        "map_features", _load_map_features(spark, source)
    )
    return with_shape_measures(features_df).drop("shape")


def state_choropleth_classes(
    spark: SparkSession,
    source: str,
    *,
    maps: str | None = None,
    tail: float = TAIL_FRACTION,
    side: TrimSide = "upper",
) -> DataFrame:
    """Assign each map feature its state's trimmed total in millions and one of seven classes."""
    totals_df = region_totals(trimmed_located_points(spark, source, tail, side))
    codes_df = read_table(spark, source, "state_codes")
    return choropleth_table(
        totals_df, codes_df, _load_map_features(spark, source, maps)
    ).select(*_CLASSIFIED_FEATURE_COLUMNS)


def map_feature_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the trimmed widget readings by map feature, for regions that exist only as GeoJSON.

    Each point is assigned to the first feature that strictly contains it, ordered by file name
    and position in the file.
    """
    feature_key = F.struct("map_file", "feature_no", "feature_id").alias("record_no")
    edges_df = ring_edges(
        shape_vertices(_load_map_features(spark, source).select(feature_key, "shape"))
    )
    region_index, points_df = run_concurrently(
        spark,
        lambda: RegionIndex(edges_df, []),
        lambda: trim_upper_tail(read_table(spark, source, "widget_points")),
    )
    totals_df = region_index.join(points_df).groupBy("record_no").agg(*point_totals())
    return totals_df.select("record_no.*", "points", "total_widgets")


def widget_map_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    maps: str | None = None,
    tail: float = TAIL_FRACTION,
    side: TrimSide = "upper",
    us_codes: bool = False,
) -> DataFrame:
    """Build a data profile, state totals and choropleth data from widget CSV files.

    Reads points from the CSV path `files` (default: the latest uploads) and boundaries from the
    GeoJSON path `maps` (default: the `map_files` table). If `us_codes` is set, uses the built-in
    postal codes instead of the `state_codes` table. Writes `widget_profile`, `rejected_points` and
    `state_totals.csv`, then uses that CSV to build `map_data` with shapes and class edges.
    """
    points_df = materialize(feed_records(spark, source, WIDGET_FEED, WIDGET_CSV, files))
    output_folder = OutputFolder(spark, output)
    totals_df = _export_trimmed_totals(points_df, source, output_folder, tail, side)
    codes_df = (
        us_state_codes(spark) if us_codes else read_table(spark, source, "state_codes")
    )
    classified_df = choropleth_table(
        totals_df, codes_df, _load_map_features(spark, source, maps)
    )
    return output_folder.publish("map_data", classified_df).select(
        *_CLASSIFIED_FEATURE_COLUMNS
    )


def geojson_map_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    maps: str | None = None,
    tail: float = TAIL_FRACTION,
    side: TrimSide = "both",
) -> DataFrame:
    """Publish the widget map as GeoJSON with `total_millions` and `map_class` on each feature.

    Reads boundaries from the GeoJSON path `maps` (default: the `map_files` table) and writes an
    enriched copy of each file to the `maps` output folder. Also writes `widget_profile`,
    `rejected_points`, `state_totals.csv` and the class edges as `map_legend`. Returns the features
    read back from the written files.
    """
    output_folder = OutputFolder(spark, output)
    points_df, codes_df = (
        read_table(spark, source, table_name)
        for table_name in ("widget_points", "state_codes")
    )
    totals_df = _export_trimmed_totals(points_df, source, output_folder, tail, side)
    map_files = _load_map_files(spark, source, maps)
    classes_df, class_edges = _classes_by_code(totals_df, codes_df)
    legend_expr = F.posexplode(F.lit(class_edges).cast("array<double>")).alias(
        "edge_no", "total_millions"
    )
    output_folder.publish("map_legend", spark.range(0, 1, 1, 1).select(legend_expr))
    exported_files = geojson_sink(map_files, classes_df, output_folder.child("maps"))
    area_sql = f"aggregate(flatten(shape), 0D, (total, ring) -> total + {ring_area_sql('.lng', '.lat')})"
    features_df = with_shape_measures(
        geojson_scan(exported_files, total_millions="double", map_class="int")
    )
    return features_df.selectExpr(
        "map_file",
        "feature_no",
        "feature_id",
        "feature_name",
        "total_millions",
        "map_class",
        "vertices",
        f"{area_sql} AS signed_area",
    )


def widget_grid_classes(
    spark: SparkSession, source: str, *, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute trimmed totals and quantile classes per grid cell, for maps below state level."""
    cells_df = _grid_totals(spark, source, cells_per_degree)
    class_edges = quantiles(cells_df, "total_widgets", CLASS_QUANTILES)
    return cells_df.withColumn(
        "map_class", quantile_class("total_widgets", class_edges)
    )


def widget_hotspots(
    spark: SparkSession,
    source: str,
    *,
    cells_per_degree: int = CELLS_PER_DEGREE,
    hot_quantile: float = 0.9,
) -> DataFrame:
    """Group adjacent grid cells with high totals into hotspots using connected components.

    Each hotspot is identified by its minimum `(cell_x, cell_y)`.
    """
    cells_df = _grid_totals(spark, source, cells_per_degree)
    (threshold,) = quantiles(cells_df, "total_widgets", [hot_quantile])
    hot_cells_df = connected_cells(
        cells_df.filter(within_bounds("total_widgets", low=threshold))
    )
    hotspots_df = hot_cells_df.groupBy("component").agg(
        F.min(F.struct("cell_x", "cell_y")).alias("least"),
        F.count("*").alias("cells"),
        F.sum("points").alias("points"),
        F.sum("total_widgets").alias("total_widgets"),
    )
    return hotspots_df.select("least.*", "cells", "points", "total_widgets")


def _classes_by_code(
    totals_df: DataFrame, codes_df: DataFrame
) -> tuple[DataFrame, list[float | None]]:
    """Return state totals and classes keyed by state code (`feature_id`), plus the class edges.

    With one row per state, the input is small enough for Spark's built-in `percentile`.
    """
    scaled_totals_df = checkpoint(
        totals_df.select(
            "state", rescale(F.col("total_widgets")).alias("total_millions")
        )
    )
    (class_edges,) = scaled_totals_df.agg(
        F.percentile("total_millions", CLASS_QUANTILES)
    ).first()
    class_edges = class_edges or [None] * len(CLASS_QUANTILES)
    classes_df = add_state_code(scaled_totals_df, "state", codes_df).select(
        F.col("state_code").alias("feature_id"),
        "total_millions",
        quantile_class("total_millions", class_edges).alias("map_class"),
    )
    return classes_df, class_edges


def _export_trimmed_totals(
    points_df: DataFrame,
    source: str,
    output_folder: OutputFolder,
    tail: float,
    side: TrimSide,
) -> DataFrame:
    """Write the profile, rejected points and totals CSV, then read the totals back."""
    valid_df, rejected_df = split_valid_points(points_df)
    (profile_df, is_within_bounds), region_index, _ = run_concurrently(
        output_folder.spark,
        lambda: trim_profile(points_df, tail, side),
        lambda: state_index(output_folder.spark, source),
        lambda: output_folder.publish("rejected_points", rejected_df),
    )
    output_folder.publish("widget_profile", profile_df)
    export_totals(
        region_totals(region_index.join(valid_df.filter(is_within_bounds))),
        output_folder,
    )
    return read_exported_totals(output_folder)


def _load_map_files(
    spark: SparkSession, source: str, maps: str | None
) -> FeatureCollections | DataFrame:
    if maps:
        return geojson_files(spark, maps)
    return geojson_bodies(read_table(spark, source, "map_files"))


def _load_map_features(
    spark: SparkSession, source: str, maps: str | None = None
) -> DataFrame:
    return geojson_scan(_load_map_files(spark, source, maps))


def _grid_totals(spark: SparkSession, source: str, cells_per_degree: int) -> DataFrame:
    points_df = trim_upper_tail(read_table(spark, source, "widget_points"))
    valid_df = points_df.filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    cell_columns = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(column_name)
        for column_name, axis in {"cell_x": "lng", "cell_y": "lat"}.items()
    ]
    return checkpoint(valid_df.groupBy(*cell_columns).agg(*point_totals()))
