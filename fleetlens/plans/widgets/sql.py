"""Reference implementations of the widget jobs in DuckDB SQL over the input tables."""

from fleetlens.plans.deliveries_sql import UPLOADED_POINTS

_EDGES = """(
    SELECT record_no, polygon_no, ring_no, lng AS x1, lat AS y1,
        lead(lng) OVER ring AS x2, lead(lat) OVER ring AS y2
    FROM state_vertices
    WINDOW ring AS (PARTITION BY record_no, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL)"""

_INNER_EDGES = "[0.3, 0.6, 0.75, 0.9, 0.95, 0.99]::DOUBLE[]"

_READINGS = "(SELECT * FROM widget_points WHERE isfinite(widgets))"


def located_points_sql(points: str) -> str:
    """Build a subquery that adds `record_no` and `state` by ray casting against all edges."""
    return f"""(
        WITH given AS MATERIALIZED (SELECT * FROM {points}),
        places AS (SELECT DISTINCT lng, lat FROM given WHERE abs(lng) < 1e9 AND abs(lat) < 1e9),
        level_edges AS (
            SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lng - x1) AS turn
            FROM places JOIN {_EDGES} ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)),
        rings AS (
            SELECT lng, lat, record_no, polygon_no, ring_no,
                count(*) FILTER ((y1 > lat) != (y2 > lat) AND (turn > 0) = (y2 > y1)) % 2 = 1 odd,
                bool_or(turn = 0 AND lng BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
            FROM level_edges GROUP BY ALL),
        polygons AS (
            SELECT lng, lat, record_no FROM rings GROUP BY lng, lat, record_no, polygon_no
            HAVING bool_or(ring_no = 0) AND bool_and(NOT touches AND odd = (ring_no = 0))),
        firsts AS (SELECT lng, lat, min(record_no) AS record_no FROM polygons GROUP BY ALL)
        SELECT given.*, record_no, state_name AS state
        FROM given LEFT JOIN firsts USING (lng, lat) LEFT JOIN state_layer USING (record_no))"""


def _quantile_sql(probability: float, points: str = "widget_points") -> str:
    quantile_expr = f"quantile_cont(widgets, {probability}::DOUBLE)"
    return f"(SELECT {quantile_expr} FROM {points} WHERE isfinite(widgets))"


def _trimmed_points_sql(points: str = "widget_points") -> str:
    return f"(SELECT * FROM {points} WHERE isfinite(widgets) AND widgets <= {_quantile_sql(0.995, points)})"


def _quantile_class_sql(subquery: str, value: str) -> str:
    return f"""(
        WITH totals AS MATERIALIZED {subquery},
        cuts AS (SELECT quantile_cont({value}, {_INNER_EDGES}) AS edges FROM totals)
        SELECT totals.*, len([edge FOR edge IN edges IF edge <= {value}])::INT AS map_class
        FROM totals, cuts)"""


_STATISTICS = f"""
    count(*) AS points, avg(widgets) AS mean, quantile_cont(widgets, 0.5) AS median,
    quantile_cont(widgets, 0.75) - quantile_cont(widgets, 0.25) AS iqr,
    min(widgets) AS minimum, max(widgets) AS maximum,
    {_quantile_sql(0.005)} AS cut_low, {_quantile_sql(0.995)} AS cut_high"""

WIDGET_TRIM_PROFILE = f"""
    SELECT 'raw' AS stage, {_STATISTICS} FROM {_READINGS}
    UNION ALL SELECT 'trimmed', {_STATISTICS} FROM {_trimmed_points_sql()}"""

TWO_SIDED_WIDGET_TRIM = f"SELECT point_id, widgets FROM {_trimmed_points_sql()} WHERE widgets >= {_quantile_sql(0.005)}"

WIDGET_QUANTILE_CLASSES = f"""
    WITH cuts AS (
        SELECT [min(widgets)] || quantile_cont(widgets, {_INNER_EDGES}) || [max(widgets)] AS edges
        FROM {_READINGS} HAVING count(*) > 0)
    SELECT n::INT AS map_class, edges[n + 1] AS lower_edge, edges[n + 2] AS upper_edge,
        count(widgets) AS points, coalesce(sum(widgets), 0) AS total_widgets
    FROM (SELECT *, unnest(range(7)) AS n FROM cuts)
    LEFT JOIN {_quantile_class_sql(_READINGS, "widgets")} readings ON readings.map_class = n
    GROUP BY 1, 2, 3"""

REJECTED_WIDGET_POINTS = """
    SELECT point_id, if(lat IS NULL OR lng IS NULL, 'missing', 'not_finite') AS reason,
        CASE WHEN isfinite(lat) THEN 'lng' WHEN isfinite(lng) THEN 'lat' ELSE 'both' END bad_field,
        if(isfinite(widgets), widgets, NULL) AS widgets
    FROM widget_points WHERE (isfinite(lat) AND isfinite(lng)) IS NOT TRUE"""

STATE_BOUNDARY_LAYER = f"""
    WITH rings AS (
        SELECT record_no, abs(sum(x1 * y2 - x2 * y1)) / if(ring_no = 0, 2, -2) AS area,
            sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS perimeter
        FROM {_EDGES} GROUP BY record_no, polygon_no, ring_no)
    SELECT * FROM (
        SELECT record_no, state_name AS state,
            count(DISTINCT polygon_no) FILTER (ring_no = 0) AS polygons,
            count(DISTINCT (polygon_no, ring_no)) FILTER (ring_no != 0) AS holes,
            count(*) AS vertices,
            min(lng) AS min_lng, min(lat) AS min_lat, max(lng) AS max_lng, max(lat) AS max_lat
        FROM state_layer JOIN state_vertices USING (record_no) GROUP BY ALL
    ) JOIN (
        SELECT record_no, sum(area) AS area, sum(perimeter) AS perimeter FROM rings GROUP BY 1
    ) USING (record_no)"""

POINT_STATE_ASSIGNMENT = f"""
    SELECT point_id, record_no, state FROM {located_points_sql("widget_points")} WHERE state IS NOT NULL"""

_SWAPPED = f"""(
    SELECT point_id, lng AS lat, lat AS lng FROM {located_points_sql("widget_points")} WHERE state IS NULL)"""

SWAPPED_COORDINATE_POINTS = f"""
    SELECT point_id, lat, lng, state FROM {located_points_sql(_SWAPPED)} WHERE state IS NOT NULL"""

NEAREST_STATE_FOR_UNMATCHED = f"""
    WITH feet AS (
        SELECT point_id, lng, lat, edges.*, greatest(0, least(1,
            ((lng - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
            / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0))) AS t
        FROM {located_points_sql("widget_points")} JOIN {_EDGES} edges
            ON lat BETWEEN least(y1, y2) - 1 AND greatest(y1, y2) + 1
            AND lng BETWEEN least(x1, x2) - 1 AND greatest(x1, x2) + 1
        WHERE state IS NULL),
    gaps AS (
        SELECT point_id, record_no,
            sqrt((x1 + t * (x2 - x1) - lng) ** 2 + (y1 + t * (y2 - y1) - lat) ** 2) AS gap,
            min(gap) OVER (PARTITION BY point_id) AS nearest
        FROM feet)
    SELECT point_id, arg_min(state_name, record_no) AS state,
        if(nearest < 1e-9, 0, nearest) AS distance
    FROM gaps JOIN state_layer USING (record_no)
    WHERE nearest <= 0.5 AND gap <= nearest + 1e-9 GROUP BY point_id, nearest"""

STATE_WIDGET_TOTALS = f"""
    SELECT state, sum(widgets) AS total_widgets FROM {located_points_sql(_trimmed_points_sql())}
    WHERE state IS NOT NULL GROUP BY state"""

WIDGET_RECONCILIATION = f"""
    SELECT outcome, count(point_id) AS points,
        coalesce(sum(widgets) FILTER (isfinite(widgets)), 0) AS total_widgets
    FROM (SELECT unnest(['no_widgets', 'trimmed', 'rejected', 'unmatched', 'matched']) AS outcome)
    LEFT JOIN (
        SELECT *, CASE WHEN isfinite(widgets) IS NOT TRUE THEN 'no_widgets'
            WHEN widgets > {_quantile_sql(0.995)} THEN 'trimmed'
            WHEN (isfinite(lat) AND isfinite(lng)) IS NOT TRUE THEN 'rejected'
            WHEN state IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome
        FROM {located_points_sql("widget_points")}
    ) USING (outcome) GROUP BY outcome"""

_STATE_READINGS = (
    f"(SELECT * FROM {located_points_sql(_READINGS)} WHERE state IS NOT NULL)"
)

STATE_WIDGET_DISTRIBUTION = f"""
    SELECT state, count(*) AS points, avg(widgets) AS mean, quantile_cont(widgets, 0.5) AS median,
        quantile_cont(widgets, 0.75) - quantile_cont(widgets, 0.25) AS iqr,
        min(widgets) AS minimum, max(widgets) AS maximum, quantile_cont(widgets, 0.995) upper_tail
    FROM {_STATE_READINGS} GROUP BY state"""

TRIM_EFFECT_BY_STATE = f"""
    SELECT state, sum(widgets) AS raw_total,
        sum(if(widgets <= high, widgets, 0)) AS upper_trim_total,
        sum(if(widgets BETWEEN low AND high, widgets, 0)) AS both_trim_total,
        count(*) FILTER (widgets < low) AS points_below,
        count(*) FILTER (widgets > high) AS points_above
    FROM (SELECT *, {_quantile_sql(0.005)} AS low, {_quantile_sql(0.995)} AS high FROM {_STATE_READINGS})
    GROUP BY state"""

MERGE_STATE_TOTALS = f"""
    SELECT state, count(DISTINCT date_trunc('quarter', observed_at)) AS batches,
        count(*) AS points, sum(widgets) AS total_widgets
    FROM {_STATE_READINGS} GROUP BY state"""

_ANSWERS = """(
    SELECT DISTINCT point_id, CASE WHEN json_valid(response) THEN
        CASE WHEN json_type(response) = 'ARRAY' THEN json_extract(response, '$[*]') END END results
    FROM geocode_responses)"""

NAMED_STATES = f"""(
    SELECT point_id, result_no, result ->> '$.address_components[0].long_name' AS state
    FROM (
        SELECT point_id, unnest(results) AS result,
            generate_subscripts(results, 1)::INT - 1 AS result_no
        FROM {_ANSWERS})
    WHERE json_array_length(result, '$.types') > 1 AND state IS NOT NULL
        AND (result ->> '$.types[0]') = 'administrative_area_level_1')"""

_FIRST_STATES = f"""(
    SELECT point_id, arg_min(state, result_no) AS geocoder_state FROM {NAMED_STATES} GROUP BY 1)"""

GEOCODED_STATE_TOTALS = f"""
    SELECT state, count(*) AS results, sum(widgets) AS total_widgets
    FROM {_trimmed_points_sql()} JOIN {NAMED_STATES} USING (point_id) GROUP BY state"""

GEOCODER_STATE_CODES = f"""
    SELECT point_id, result_no, state, state_code
    FROM {NAMED_STATES} LEFT JOIN state_codes ON state_name = state"""

GEOCODER_POLYGON_AGREEMENT = f"""
    SELECT state AS polygon_state, geocoder_state, count(*) AS points,
        state IS NOT DISTINCT FROM geocoder_state AS agree
    FROM {located_points_sql("widget_points SEMI JOIN geocode_responses USING (point_id)")}
    LEFT JOIN {_FIRST_STATES} USING (point_id) GROUP BY state, geocoder_state"""

STATE_TOTALS_WITH_FALLBACK = f"""
    SELECT state_name AS state, sum(widgets) AS total_widgets,
        count(*) FILTER (points.state IS NULL) AS fallback_points,
        sum(if(points.state IS NULL, widgets, 0)) AS fallback_widgets
    FROM {located_points_sql(_trimmed_points_sql())} points LEFT JOIN {_FIRST_STATES} USING (point_id)
    JOIN state_layer ON state_name = coalesce(points.state, geocoder_state) GROUP BY state_name"""

GEOCODE_BACKLOG = f"""
    WITH asked AS (
        SELECT lat, lng, count(results) > 0 AS answered
        FROM widget_points JOIN {_ANSWERS} USING (point_id) GROUP BY ALL)
    SELECT min(point_id) AS first_point_id, lat, lng, count(*) AS points,
        sum(widgets) AS total_widgets, answered IS NOT NULL AS tried
    FROM {_trimmed_points_sql()} LEFT JOIN asked USING (lat, lng)
    WHERE isfinite(lat) AND isfinite(lng) AND answered IS NOT TRUE GROUP BY ALL"""

_FEATURES = """(
    SELECT file_name AS map_file, generate_subscripts(features, 1)::INT - 1 AS feature_no,
        unnest(features) AS feature
    FROM (
        SELECT file_name, CASE WHEN json_valid(body) THEN
            CASE WHEN (body ->> 'type') = 'FeatureCollection' THEN body -> '$.features[*]' END
        END AS features FROM map_files))"""

_SHAPES = f"""(
    SELECT *, feature ->> '$.geometry.type' AS geometry_type,
        CASE geometry_type WHEN 'MultiPolygon' THEN feature ->> '$.geometry.coordinates'
            WHEN 'Polygon' THEN '[' || (feature ->> '$.geometry.coordinates') || ']'
            ELSE '[]' END::JSON::DOUBLE[][][][] AS shape
    FROM {_FEATURES})"""

MAP_FEATURE_TOTALS = f"""
    WITH state_layer AS (
        SELECT *, row_number() OVER (ORDER BY map_file, feature_no) AS record_no,
            feature ->> 'id' AS state_name
        FROM {_SHAPES}),
    state_vertices AS (
        SELECT record_no, polygon_no, ring_from_1 - 1 AS ring_no, vertex_no, xy[1] lng, xy[2] lat
        FROM state_layer, unnest(shape) WITH ORDINALITY p(polygon, polygon_no),
            unnest(polygon) WITH ORDINALITY r(ring, ring_from_1),
            unnest(ring) WITH ORDINALITY v(xy, vertex_no))
    SELECT map_file, feature_no, state AS feature_id, count(*) points, sum(widgets) total_widgets
    FROM {located_points_sql(_trimmed_points_sql())} JOIN state_layer USING (record_no) GROUP BY ALL"""

GEOJSON_FEATURE_SCAN = f"""
    WITH positions AS (
        SELECT *, [xy[1] FOR xy IN flatten(flatten(shape))] AS lngs,
            [xy[2] FOR xy IN flatten(flatten(shape))] AS lats
        FROM {_SHAPES})
    SELECT map_file, feature_no, feature ->> 'id' AS feature_id,
        feature ->> '$.properties.name' AS feature_name, geometry_type,
        len(shape) AS polygons, len(flatten(shape)) AS rings, len(lngs) AS vertices,
        list_min(lngs) AS min_lng, list_min(lats) AS min_lat,
        list_max(lngs) AS max_lng, list_max(lats) AS max_lat
    FROM positions"""


def _choropleth_sql(points: str) -> str:
    scaled_totals_sql = f"""(
        SELECT state AS state_name, sum(widgets) / 1e6 AS total_millions
        FROM {located_points_sql(_trimmed_points_sql(points))} WHERE state IS NOT NULL GROUP BY state)"""
    return f"""
        SELECT map_file, feature_no, feature ->> 'id' AS feature_id, total_millions, map_class
        FROM {_quantile_class_sql(scaled_totals_sql, "total_millions")} JOIN state_codes USING (state_name)
        RIGHT JOIN {_FEATURES} ON state_code = (feature ->> 'id')"""


STATE_CHOROPLETH_CLASSES = _choropleth_sql("widget_points")

WIDGET_MAP_JOB = (
    f"WITH uploaded AS MATERIALIZED ({UPLOADED_POINTS}) {_choropleth_sql('uploaded')}"
)

_CELLS = f"""(
    SELECT floor(lng * 4)::INT AS cell_x, floor(lat * 4)::INT AS cell_y,
        count(*) AS points, sum(widgets) AS total_widgets
    FROM {_trimmed_points_sql()} WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY 1, 2)"""

WIDGET_GRID_CLASSES = f"SELECT * FROM {_quantile_class_sql(_CELLS, 'total_widgets')}"

WIDGET_HOTSPOTS = f"""
    WITH RECURSIVE hot AS MATERIALIZED (
        SELECT * FROM {_CELLS}
        QUALIFY total_widgets >= quantile_cont(total_widgets, 0.9::DOUBLE) OVER ()),
    linked AS (
        SELECT cell_x, cell_y, cell_x AS x, cell_y AS y FROM hot
        UNION
        SELECT linked.cell_x, linked.cell_y, hot.cell_x, hot.cell_y
        FROM linked JOIN hot ON abs(hot.cell_x - x) <= 1 AND abs(hot.cell_y - y) <= 1),
    named AS (SELECT cell_x, cell_y, min([x, y]) AS least_cell FROM linked GROUP BY ALL)
    SELECT least_cell[1] AS cell_x, least_cell[2] AS cell_y, count(*) AS cells,
        sum(points)::BIGINT AS points, sum(total_widgets) AS total_widgets
    FROM named JOIN hot USING (cell_x, cell_y) GROUP BY least_cell"""

WIDGET_POINT_LAYER_JOB = f"""
    SELECT point_id, least(31, floor((lng + 180) / 360 * 32))::INT AS tile_x,
        floor(16 * (1 - asinh(tan(radians(lat))) / pi()))::INT AS tile_y,
        row_number() OVER (PARTITION BY tile_x, tile_y ORDER BY point_id) - 1 AS feature_no,
        lng, lat, widgets
    FROM {_trimmed_points_sql()} WHERE lat BETWEEN -85 AND 85 AND lng BETWEEN -180 AND 180"""
