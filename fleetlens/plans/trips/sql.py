"""Reference queries for the trip jobs, written in DuckDB SQL over the input tables."""

_TEST_ACCOUNTS = "(SELECT uuid FROM driver WHERE is_test_account)"

TRIPS = (
    "(SELECT *, (status IS NOT DISTINCT FROM 'cancelled')::INT AS cancelled FROM trips)"
)

REAL_TRIP_ROWS = f"""(
    SELECT * FROM {TRIPS} WHERE driver_uuid IS NOT NULL AND driver_uuid NOT IN {_TEST_ACCOUNTS})"""

REAL_TRIPS = f"(SELECT DISTINCT * FROM {REAL_TRIP_ROWS})"

LOCAL_TIME = r"""CASE
    WHEN regexp_full_match(city.timezone, '[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
        THEN request_at + (city.timezone[2:] || ':00')::INTERVAL * (city.timezone[1] || '1')::INT
    WHEN city.timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%')
        OR city.timezone = 'UTC'
        THEN timezone(city.timezone, timezone('UTC', request_at))
    END"""

_REAL_LOCAL_TRIPS = f"""(
    SELECT t.*, {LOCAL_TIME} AS local_at
    FROM {REAL_TRIPS} t JOIN city ON city.uuid = t.city_uuid)"""

NUMBERED_REAL_TRIPS = f"""(
    SELECT *,
        row_number() OVER (PARTITION BY driver_uuid ORDER BY request_at, uuid) AS from_first,
        row_number() OVER (PARTITION BY driver_uuid ORDER BY request_at DESC, uuid DESC) from_last,
        min(request_at) OVER (PARTITION BY driver_uuid) AS started_at
    FROM {REAL_TRIPS} WHERE request_at IS NOT NULL)"""


def _history_join_sql(trips: str) -> str:
    """Build SQL that adds history aggregates to each trip, using a self-join, not window frames."""
    return f"""(
        WITH numbered AS (
            SELECT *, row_number() OVER (PARTITION BY driver_uuid ORDER BY request_at, uuid) AS n
            FROM {trips} WHERE driver_uuid IS NOT NULL AND request_at IS NOT NULL),
        moments AS (SELECT driver_uuid, request_at, max(n) AS n FROM numbered GROUP BY ALL),
        histories AS (
            SELECT m.driver_uuid, m.request_at,
                count(*) AS seen,
                sum(h.cancelled)::BIGINT AS seen_cancelled,
                avg(h.cancelled) AS overall,
                avg(h.cancelled) FILTER (h.n <= 100) AS earliest,
                avg(h.cancelled) FILTER (h.n > m.n - 100) AS latest
            FROM moments m
            JOIN numbered h ON h.driver_uuid = m.driver_uuid AND h.request_at <= m.request_at
            GROUP BY ALL)
        SELECT * FROM {trips} LEFT JOIN histories USING (driver_uuid, request_at))"""


REAL_DRIVER_SHARE = """
    SELECT count(*) AS drivers, count(*) FILTER (NOT is_test_account) AS real_drivers,
        real_drivers * 100 / nullif(drivers, 0) AS not_test_driver_percentage
    FROM driver"""

COMPLETED_TRIP_COUNT = f"""
    SELECT count(*) AS completed_trips FROM trips
    WHERE driver_uuid NOT IN {_TEST_ACCOUNTS} AND status = 'completed'
        AND completed_at BETWEEN '2016-01-01' AND '2016-12-31 23:59:59'"""

TRIPS_IN_LOCAL_TIME = f"""
    SELECT *, local_request_at::DATE AS local_date FROM (
        SELECT trips.uuid AS trip_uuid, city_name, country_name, {LOCAL_TIME} AS local_request_at
        FROM trips JOIN city ON city.uuid = trips.city_uuid)"""

TRIPS_PER_DRIVER_BY_CITY = f"""
    SELECT city_name, count(*) AS trips, count(DISTINCT driver_uuid) AS drivers,
        count(*) / nullif(drivers, 0) AS average_trip_per_driver,
        count(*) > 100000 AS above_threshold
    FROM trips JOIN city ON city.uuid = trips.city_uuid
    WHERE country_name = 'United State'
        AND {LOCAL_TIME} BETWEEN '2017-01-01' AND '2017-01-31 23:59:59'
    GROUP BY city_name"""

BUSY_CITY_MONTHS = """
    SELECT city_uuid, date_trunc('month', request_at)::DATE AS month_start, count(*) AS trips,
        avg(count(*)) OVER () AS mean_trips,
        count(*) * 100 / sum(count(*)) OVER () AS trip_percentage
    FROM trips WHERE city_uuid IS NOT NULL AND request_at IS NOT NULL
    GROUP BY 1, 2 QUALIFY count(*) > mean_trips"""

CITY_MONTH_TRIP_METRICS = f"""
    SELECT city_uuid, date_trunc('month', local_at)::DATE AS month_start, count(*) AS trips,
        count(DISTINCT driver_uuid) AS drivers,
        count(*) FILTER (status = 'completed') AS completed,
        count(*) FILTER (status = 'cancelled') AS cancelled,
        count(*) / drivers AS average_trip_per_driver, avg(t.cancelled) AS pct_cancelled
    FROM {_REAL_LOCAL_TRIPS} t WHERE local_at IS NOT NULL GROUP BY 1, 2"""

LOCAL_HOUR_DEMAND = f"""
    SELECT city_uuid, isodow(local_at)::INT AS local_weekday, hour(local_at)::INT AS local_hour,
        count(*) AS trips, avg(cancelled) AS pct_cancelled,
        count(*) / sum(count(*)) OVER (PARTITION BY city_uuid) AS city_share
    FROM {_REAL_LOCAL_TRIPS} WHERE local_at IS NOT NULL GROUP BY 1, 2, 3"""

TRIP_INTEGRITY_AUDIT = """
    SELECT check_name, failing_rows, failing_rows * 100 / nullif(total, 0) AS failing_percentage
    FROM (
        SELECT count(*) AS total,
            count(*) - count(DISTINCT t.uuid) AS repeated_row,
            count(*) FILTER (driver_uuid IS NULL) AS null_driver,
            count(*) FILTER (city_uuid IS NULL) AS null_city,
            count(*) FILTER (request_at IS NULL) AS null_request,
            count(driver_uuid) - count(driver.uuid) AS unknown_driver,
            count(city_uuid) - count(city.uuid) AS unknown_city,
            count(*) FILTER (lower(trim(status, ' ')) IN ('completed', 'cancelled'))
                - count(*) FILTER (status IN ('completed', 'cancelled')) AS status_spelling,
            count(*) FILTER (status = 'completed' AND completed_at IS NULL) completed_without_time,
            count(*) FILTER (completed_at < request_at) AS ends_before_start
        FROM trips t
        LEFT JOIN driver ON driver.uuid = t.driver_uuid
        LEFT JOIN city ON city.uuid = t.city_uuid
    ) UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE total)))"""

TRIPS_BY_ACCOUNT_KIND = """
    SELECT city_uuid,
        CASE WHEN driver_uuid IS NULL THEN 'none' WHEN driver.uuid IS NULL THEN 'unknown'
            WHEN is_test_account THEN 'test' WHEN NOT is_test_account THEN 'real'
            ELSE 'unflagged' END AS account_kind,
        count(*) AS trips, count(*) FILTER (status = 'completed') AS completed,
        count(DISTINCT driver_uuid) AS drivers,
        count(*) * 100 / sum(count(*)) OVER (PARTITION BY city_uuid) AS trip_percentage
    FROM trips LEFT JOIN driver ON driver.uuid = driver_uuid GROUP BY 1, 2"""

CANCELLATION_RATE_TABLE = f"""
    SELECT driver_uuid, uuid AS trip_uuid, overall AS pct_cancelled, earliest pct_cancelled_last100
    FROM {_history_join_sql(TRIPS)} WHERE driver_uuid NOT IN {_TEST_ACCOUNTS}"""

PRIOR_TRIP_COUNTS = f"""
    SELECT uuid AS trip_uuid, driver_uuid,
        coalesce(seen, 0) AS trips_so_far, coalesce(seen_cancelled, 0) AS cancelled_so_far
    FROM {_history_join_sql(TRIPS)}"""

TRAILING_CANCELLATION_RATE = f"""
    SELECT uuid AS trip_uuid, driver_uuid,
        least(coalesce(seen, 0), 100) AS recent_trips, latest AS pct_cancelled_recent
    FROM {_history_join_sql(REAL_TRIP_ROWS)}"""

FIRST_TRIPS_PER_DRIVER = """
    SELECT driver_uuid,
        row_number() OVER (PARTITION BY driver_uuid ORDER BY request_at, uuid)::INT AS trip_no,
        uuid AS trip_uuid, request_at, status
    FROM trips WHERE driver_uuid IS NOT NULL AND request_at IS NOT NULL QUALIFY trip_no <= 100"""

DRIVER_CANCELLATION_SCORECARD = f"""
    SELECT driver.uuid AS driver_uuid, count(t.uuid) AS trips, max(request_at) AS last_request_at,
        avg(cancelled) AS pct_cancelled,
        avg(cancelled) FILTER (from_first <= 100) AS pct_first100,
        avg(cancelled) FILTER (from_last <= 100) AS pct_latest100
    FROM driver LEFT JOIN {NUMBERED_REAL_TRIPS} t ON t.driver_uuid = driver.uuid
    WHERE is_test_account IS NOT TRUE GROUP BY 1"""

TOP_CANCELLING_DRIVERS = f"""
    SELECT city_uuid,
        row_number() OVER (
            PARTITION BY city_uuid
            ORDER BY sum(cancelled) / count(*) DESC, count(*) DESC, driver_uuid
        )::INT AS place,
        driver_uuid, count(*) AS trips, avg(cancelled) AS pct_cancelled
    FROM {REAL_TRIPS} WHERE city_uuid IS NOT NULL
    GROUP BY city_uuid, driver_uuid HAVING count(*) >= 20 QUALIFY place <= 10"""

CANCELLATION_BY_EXPERIENCE = f"""
    SELECT date_trunc('month', started_at)::DATE AS cohort_month,
        ((from_first - 1) // 100)::INT AS trip_block,
        count(DISTINCT driver_uuid) AS drivers, count(*) AS trips, avg(cancelled) AS pct_cancelled
    FROM {NUMBERED_REAL_TRIPS} GROUP BY 1, 2"""

_EARLY_TRIPS = f"(SELECT * FROM {REAL_TRIPS} WHERE recorded_at < '2017-01-01')"

CANCELLATION_RATE_REFRESH = f"""
    SELECT uuid AS trip_uuid, now.driver_uuid,
        now.overall AS pct_cancelled, now.earliest AS pct_cancelled_last100,
        CASE WHEN was.uuid IS NULL THEN 'inserted'
            WHEN abs(now.overall - was.overall) + abs(now.earliest - was.earliest) > 1e-15
                THEN 'updated'
            ELSE 'unchanged' END AS change_kind
    FROM {_history_join_sql(REAL_TRIPS)} now LEFT JOIN {_history_join_sql(_EARLY_TRIPS)} was USING (uuid)"""

TRIP_METRICS_JOB = f"""
    FROM (SELECT not_test_driver_percentage FROM ({REAL_DRIVER_SHARE})), ({COMPLETED_TRIP_COUNT}),
        (SELECT count(*) AS cities, coalesce(sum(trips), 0)::BIGINT AS city_trips,
            count(*) FILTER (trips > 100000) AS busy_cities FROM ({TRIPS_PER_DRIVER_BY_CITY})),
        (SELECT count(*) AS cancellation_rows, avg(pct_cancelled) AS mean_pct_cancelled,
            avg(pct_cancelled_last100) AS mean_pct_cancelled_last100
        FROM ({CANCELLATION_RATE_TABLE}))"""

DRIVER_SHIFTS = f"""
    WITH spans AS (
        SELECT *, greatest(request_at, completed_at) AS ends_at, max(ends_at) OVER (
            PARTITION BY driver_uuid ORDER BY request_at, uuid
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM {REAL_TRIPS} WHERE request_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (request_at > reached + INTERVAL 60 MINUTE) OVER (
            PARTITION BY driver_uuid ORDER BY request_at, uuid) AS shift_no
        FROM spans)
    SELECT driver_uuid, min(request_at) AS shift_start, max(ends_at) AS shift_end,
        count(*) AS trips, sum(cancelled)::BIGINT AS cancelled,
        sum(greatest(epoch_us(ends_at) - epoch_us(greatest(request_at, reached)), 0)) / 1e6
            AS busy_seconds
    FROM numbered GROUP BY driver_uuid, shift_no"""

DRIVER_HISTORY_JOB = f"""
    WITH timed AS (
        SELECT *, (date_trunc('quarter', recorded_at) + INTERVAL 3 MONTH)::DATE AS known_from
        FROM {REAL_TRIPS} WHERE request_at IS NOT NULL),
    periods AS (
        SELECT driver_uuid, valid_from,
            min(known_from) FILTER (known_from > valid_from) AS valid_to,
            max(request_at) FILTER (known_from < valid_from) AS latest_before
        FROM (SELECT DISTINCT driver_uuid, known_from AS valid_from FROM timed)
        JOIN timed USING (driver_uuid) GROUP BY 1, 2)
    SELECT driver_uuid, valid_from, valid_to, count(*) AS trips, avg(cancelled) AS pct_cancelled,
        count(*) FILTER (known_from = valid_from AND request_at <= latest_before) AS late_trips
    FROM periods JOIN timed USING (driver_uuid) WHERE known_from <= valid_from GROUP BY 1, 2, 3"""

DRIVER_TURNOVER = f"""
    WITH active AS (
        SELECT DISTINCT city_uuid, driver_uuid, date_trunc('month', request_at)::DATE month_start
        FROM {REAL_TRIP_ROWS} WHERE city_uuid IS NOT NULL AND request_at IS NOT NULL),
    present AS (
        SELECT *, month_start = min(month_start) OVER (PARTITION BY city_uuid, driver_uuid) is_new
        FROM active),
    expected AS (
        SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), true AS was_active
        FROM active)
    SELECT city_uuid, month_start, count(is_new) AS drivers, count(*) FILTER (is_new) new_drivers,
        count(is_new) FILTER (was_active) AS retained_drivers,
        drivers - new_drivers - retained_drivers AS returned_drivers,
        count(*) - drivers AS lapsed_drivers
    FROM present FULL JOIN expected USING (city_uuid, driver_uuid, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM active) GROUP BY 1, 2"""
