"""DuckDB reference SQL for the CSV upload jobs."""

_UNQUOTED = (
    """CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END"""
)

_LINES = rf"""(
    WITH files AS (
        SELECT *, string_split(ltrim(body, chr(65279) || chr(13) || chr(10)), chr(10)) AS lines
        FROM csv_uploads),
    lines AS (
        SELECT upload_id, feed, file_name, generate_subscripts(lines, 1)::INT AS line_no,
            regexp_replace(unnest(lines), '\r$', '') AS line
        FROM files),
    split AS (
        SELECT *, CASE WHEN len(string_split(line, '"')) % 2 = 1 THEN [
            {_UNQUOTED} FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] END AS fields
        FROM lines WHERE line != '')
    SELECT record.*, head.fields AS header,
        coalesce(len(record.fields) != len(head.fields), true) AS malformed
    FROM split record JOIN split head ON head.upload_id = record.upload_id AND head.line_no = 1)"""

_DECIMAL = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def parse_integer_sql(text: str, as_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?\d+) *$', 1) AS {as_type})"


def number(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {_DECIMAL}) AND isfinite({value}) THEN {value} END"


def _field_sql(name: str) -> str:
    return f"CASE WHEN NOT malformed THEN nullif(fields[list_position(header, '{name}')], '') END"


def _latest_records_sql(feed: str) -> str:
    return f"""{_LINES} WHERE line_no > 1 AND upload_id IN (
        SELECT max(upload_id) FROM csv_uploads WHERE feed = '{feed}' GROUP BY file_name)"""


ACCIDENT_CSV_INGEST = f"""
    SELECT upload_id, line_no, malformed,
        {_field_sql("Month_Ending")} AS month_ending, {_field_sql("Segment")} AS segment,
        {_field_sql("City")} AS city, {_field_sql("Product")} AS product, {_field_sql("Miles")} AS miles,
        {parse_integer_sql(_field_sql("Reported_Accidents"))} AS reported_accidents
    FROM {_latest_records_sql("accidents")}"""

UPLOADED_POINTS = f"""
    SELECT file_name, line_no, upload_id, {number(_field_sql("lat"))} AS lat,
        {number(_field_sql("lng"))} AS lng, {number(_field_sql("widgets"))} AS widgets
    FROM {_latest_records_sql("widgets")} AND NOT malformed"""

CSV_SCHEMA_INFERENCE = f"""
    WITH cells AS (
        SELECT upload_id, line_no, generate_subscripts(header, 1)::INT - 1 AS column_no,
            unnest(header) AS column_name, unnest(fields) AS text
        FROM {_LINES} WHERE NOT malformed)
    SELECT upload_id, column_no, column_name,
        min(CASE WHEN line_no = 1 OR text = '' THEN NULL
            WHEN {parse_integer_sql("text")} IS NOT NULL THEN '3 bigint'
            WHEN regexp_full_match(lower(text), {_DECIMAL} || '| *[+-]?(nan|inf) *') THEN '2 double'
            ELSE '1 string' END)[3:] AS inferred_type,
        count(*) FILTER (line_no > 1 AND text != '') AS filled,
        count(*) FILTER (line_no > 1 AND text = '') AS missing
    FROM cells GROUP BY 1, 2, 3"""
