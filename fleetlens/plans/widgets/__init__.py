"""Jobs that analyze widget readings and their locations."""

from fleetlens.plans.widgets.geocoding import (
    geocode_backlog,
    geocoded_state_totals,
    geocoder_polygon_agreement,
    geocoder_state_codes,
    nearest_geocoder_answer,
    state_totals_with_fallback,
)
from fleetlens.plans.widgets.live_geocoding import live_reverse_geocoding
from fleetlens.plans.widgets.maps import (
    geojson_feature_scan,
    geojson_map_export,
    map_feature_totals,
    state_choropleth_classes,
    widget_grid_classes,
    widget_hotspots,
    widget_map_job,
)
from fleetlens.plans.widgets.point_layer import widget_point_layer_job
from fleetlens.plans.widgets.readings import (
    approx_widget_quantiles,
    rejected_widget_points,
    two_sided_widget_trim,
    widget_quantile_classes,
    widget_trim_profile,
)
from fleetlens.plans.widgets.states import (
    nearest_state_for_unmatched,
    point_state_assignment,
    state_boundary_layer,
    state_overlap_audit,
    swapped_coordinate_points,
)
from fleetlens.plans.widgets.totals import (
    approx_trimmed_state_totals,
    merge_state_totals,
    sampled_state_totals,
    state_widget_distribution,
    state_widget_totals,
    trim_effect_by_state,
    widget_reconciliation,
)

__all__ = [
    "approx_trimmed_state_totals",
    "approx_widget_quantiles",
    "geocode_backlog",
    "geocoded_state_totals",
    "geocoder_polygon_agreement",
    "geocoder_state_codes",
    "geojson_feature_scan",
    "geojson_map_export",
    "live_reverse_geocoding",
    "map_feature_totals",
    "merge_state_totals",
    "nearest_geocoder_answer",
    "nearest_state_for_unmatched",
    "point_state_assignment",
    "rejected_widget_points",
    "sampled_state_totals",
    "state_boundary_layer",
    "state_choropleth_classes",
    "state_overlap_audit",
    "state_totals_with_fallback",
    "state_widget_distribution",
    "state_widget_totals",
    "swapped_coordinate_points",
    "trim_effect_by_state",
    "two_sided_widget_trim",
    "widget_grid_classes",
    "widget_hotspots",
    "widget_map_job",
    "widget_point_layer_job",
    "widget_quantile_classes",
    "widget_reconciliation",
    "widget_trim_profile",
]
