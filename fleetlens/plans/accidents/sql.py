"""DuckDB reference SQL for the accident jobs, excluding model fitting."""

from fleetlens.plans.deliveries_sql import parse_integer_sql, number

CHECKED = rf"""(
    WITH parsed AS (
        SELECT row_id, received_on, segment, reported_accidents,
            trim(r.month_ending, ' ') AS written,
            regexp_replace(written, '\d', '9', 'g') AS digits,
            CASE WHEN contains(written, '0000') THEN NULL
                WHEN digits = '9999-99-99' THEN try_strptime(written, '%Y-%m-%d')
                WHEN regexp_full_match(digits, '99?/99?/9999')
                    THEN try_strptime(written, '%m/%d/%Y')
                WHEN regexp_full_match(digits, '99?/99?/99')
                    THEN try_strptime(written[:-3] || '20' || written[-2:], '%m/%d/%Y')
            END::DATE AS month_ending,
            {parse_integer_sql("r.city[6:]", "INT")} AS city,
            {parse_integer_sql("r.product[9:]", "INT")} AS product,
            {number("replace(r.miles, ',', '')")} AS miles,
            coalesce('' IN (r.month_ending, segment, r.city, r.product, r.miles), true)
                OR reported_accidents IS NULL AS is_missing
        FROM accident_reports r)
    SELECT *, reported_accidents / miles * 1e6 AS accident_rate,
        CASE WHEN is_missing THEN 'missing' WHEN month_ending IS NULL THEN 'bad_date'
            WHEN miles IS NULL THEN 'bad_miles' WHEN city IS NULL THEN 'bad_city'
            WHEN product IS NULL THEN 'bad_product' WHEN miles <= 0 THEN 'no_miles'
            WHEN reported_accidents < 0 THEN 'negative_accidents'
            WHEN accident_rate >= 2000 THEN 'outlier' END AS reason
    FROM parsed)"""

CLEAN = f"(SELECT * FROM {CHECKED} WHERE reason IS NULL)"

_RATE = "sum(reported_accidents) / sum(miles) * 1e6"

TOTALS = f"sum(reported_accidents)::BIGINT accidents, sum(miles) AS miles, {_RATE} AS accident_rate"

CLEAN_ACCIDENT_REPORTS = f"""
    SELECT row_id, month_ending, segment, city, product, miles, reported_accidents, accident_rate
    FROM {CLEAN}"""

REJECTED_ACCIDENT_REPORTS = (
    f"SELECT row_id, reason FROM {CHECKED} WHERE reason IS NOT NULL"
)

ACCIDENT_OUTLIER_REVIEW = f"""
    SELECT row_id, month_ending, city, product, accident_rate, coalesce(peers, 0) AS peer_reports,
        peer_rate, peer_rate * miles / 1e6 AS expected_accidents
    FROM {CHECKED} LEFT JOIN (
        SELECT city, product, count(*) AS peers, {_RATE} AS peer_rate FROM {CLEAN} GROUP BY ALL
    ) USING (city, product)
    WHERE reason = 'outlier'"""

REPEATED_ACCIDENT_REPORTS = f"""
    SELECT min(row_id) AS first_row_id, count(*) AS copies,
        reported_accidents * (copies - 1) AS extra_accidents, miles * (copies - 1) AS extra_miles
    FROM {CLEAN} GROUP BY month_ending, segment, city, product, miles, reported_accidents
    HAVING copies > 1"""

ACCIDENT_RATES_BY_DIMENSION = f"""
    WITH clean AS MATERIALIZED {CLEAN}
    SELECT 'month' AS dimension, month_ending::TEXT AS member, {TOTALS} FROM clean GROUP BY 2
    UNION ALL SELECT 'segment', segment, {TOTALS} FROM clean GROUP BY 2
    UNION ALL SELECT 'city', city::TEXT, {TOTALS} FROM clean GROUP BY 2
    UNION ALL SELECT 'product', product::TEXT, {TOTALS} FROM clean GROUP BY 2"""

ACCIDENT_RATE_CUBE = f"""
    SELECT year(month_ending)::INT AS report_year, segment, city, product,
        count(*) AS reports, {TOTALS}
    FROM {CLEAN} GROUP BY CUBE (report_year, segment, city, product) HAVING reports > 0"""

STANDARDIZED_CITY_RATES = f"""
    SELECT city, sum(reported_accidents)::BIGINT AS accidents, sum(miles) AS miles,
        sum(expected) AS expected_accidents, {_RATE} AS accident_rate,
        accidents / nullif(expected_accidents, 0) AS accident_ratio
    FROM (
        SELECT *, miles * sum(reported_accidents) OVER mix / sum(miles) OVER mix AS expected
        FROM {CLEAN} WINDOW mix AS (PARTITION BY segment, product))
    GROUP BY city"""

LATEST_RATE_PER_SERIES = f"""
    SELECT segment, city, product, month_ending, {_RATE} AS accident_rate,
        count(*) OVER series AS months
    FROM {CLEAN} GROUP BY 1, 2, 3, 4
    WINDOW series AS (PARTITION BY segment, city, product)
    QUALIFY month_ending = max(month_ending) OVER series"""

ACCIDENT_TOTALS_UPSERT = f"""
    WITH batches AS (
        SELECT month_ending, city, year(received_on) AS batch, {_RATE} AS rate,
            sum(reported_accidents) AS reported_accidents, sum(miles) AS miles
        FROM {CLEAN} GROUP BY 1, 2, 3)
    SELECT month_ending, city, {TOTALS}, arg_min(rate, batch) AS first_rate, count(*) AS batches
    FROM batches GROUP BY 1, 2"""

ACCIDENT_SERIES_GAPS = f"""
    WITH months AS (
        SELECT DISTINCT city, product, date_trunc('month', month_ending) AS start FROM {CLEAN}),
    steps AS (
        SELECT *, lead(start) OVER (PARTITION BY city, product ORDER BY start) AS next FROM months)
    SELECT city, product, last_day(start + INTERVAL 1 MONTH) AS gap_start,
        next::DATE - 1 AS gap_end, date_diff('month', start, next)::INT - 1 AS missing_months
    FROM steps WHERE missing_months > 0"""

CITY_RATE_LAG_FEATURES = f"""
    SELECT *, {", ".join(f"lag(accident_rate, {k}) OVER series AS lag_{k}" for k in range(1, 7))}
    FROM (SELECT city, month_ending, {_RATE} AS accident_rate FROM {CLEAN} GROUP BY 1, 2)
    WINDOW series AS (PARTITION BY city ORDER BY month_ending)
    QUALIFY row_number() OVER series > 6"""

_QUARTILES = """
    quantile_cont(accident_rate, 0.25) OVER (PARTITION BY product) AS q1,
    quantile_cont(accident_rate, 0.75) OVER (PARTITION BY product) AS q3"""

_INSIDE_FENCES = "accident_rate BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"

PRODUCT_RATE_BOX_STATS = f"""
    SELECT product, count(*) AS reports, q1, quantile_cont(accident_rate, 0.5) AS median, q3,
        min(accident_rate) FILTER ({_INSIDE_FENCES}) AS whisker_low,
        max(accident_rate) FILTER ({_INSIDE_FENCES}) AS whisker_high,
        count(*) FILTER (NOT {_INSIDE_FENCES}) AS outliers
    FROM (SELECT *, {_QUARTILES} FROM {CLEAN}) GROUP BY product, q1, q3"""

ITERATIVE_RATE_OUTLIER_TRIM = f"""
    WITH RECURSIVE remaining AS (
        SELECT 0 AS rounds, product, accident_rate, reported_accidents, miles,
            count(*) OVER (PARTITION BY product) AS reports
        FROM {CLEAN}
        UNION ALL
        SELECT rounds + 1, product, accident_rate, reported_accidents, miles, reports
        FROM (SELECT *, {_QUARTILES} FROM remaining)
        QUALIFY {_INSIDE_FENCES} AND NOT bool_and({_INSIDE_FENCES}) OVER (PARTITION BY product))
    SELECT product, rounds, count(*) AS kept, reports - kept AS removed,
        max(accident_rate) AS max_kept_rate, {_RATE} AS accident_rate
    FROM remaining GROUP BY product, rounds, reports
    QUALIFY rounds = max(rounds) OVER (PARTITION BY product)"""

ONE_HOT_REPORT_FEATURES = f"""
    WITH clean AS MATERIALIZED {CLEAN},
    levels AS (
        SELECT coalesce(list_sort(list(DISTINCT segment[9:])), []) AS segments,
            coalesce(list_sort(list(DISTINCT city)), []) AS cities,
            coalesce(list_sort(list(DISTINCT product)), []) AS products
        FROM clean WHERE month_ending < '2016-01-01')
    SELECT row_id, list_position(segments, segment[9:]) - 1 AS segment_slot,
        (len(segments) + list_position(cities, city) - 1)::INT AS city_slot,
        (len(segments) + len(cities) + list_position(products, product) - 1)::INT AS product_slot,
        (len(segments) + len(cities) + len(products))::INT AS width
    FROM clean, levels"""

_BY_MEMBER = f"""(
    SELECT *, unnest(['segment', 'city', 'product']) AS dimension,
        unnest([segment, city::TEXT, product::TEXT]) AS member
    FROM {CLEAN})"""

ACCIDENT_RATE_CHANGE_BREAKDOWN = f"""
    WITH years AS (
        SELECT year(month_ending)::INT AS report_year, dimension, member, {_RATE} AS rate,
            sum(miles) / sum(sum(miles)) OVER (PARTITION BY report_year, dimension) AS share
        FROM {_BY_MEMBER} GROUP BY 1, 2, 3),
    pairs AS (
        SELECT report_year, dimension, member,
            coalesce(a.share, 0) AS share_a, coalesce(b.share, 0) AS share_b,
            coalesce(a.rate, b.rate) AS rate_a, coalesce(b.rate, a.rate) AS rate_b
        FROM (SELECT * REPLACE (report_year + 1 AS report_year) FROM years) a
        FULL JOIN years b USING (report_year, dimension, member))
    SELECT report_year, dimension, member, (share_b - share_a) * (rate_a + rate_b) / 2 mix_effect,
        (rate_b - rate_a) * (share_a + share_b) / 2 AS rate_effect
    FROM pairs
    WHERE report_year IN (SELECT report_year FROM years INTERSECT SELECT report_year + 1 FROM years)
    """

STORED_RATE_TRENDS = f"""
    WITH months AS (
        SELECT dimension, member, date_trunc('month', month_ending)::DATE AS month_start, {TOTALS}
        FROM {_BY_MEMBER} WHERE dimension != 'product' GROUP BY 1, 2, 3),
    pairs AS (
        SELECT dimension, member, m.month_start, h.accidents, h.miles,
            date_diff('month', h.month_start, m.month_start) AS age
        FROM months m JOIN months h USING (dimension, member) WHERE age BETWEEN 0 AND 23)
    SELECT dimension, member, month_start, (count(*) FILTER (age < 12))::INT AS months,
        sum(accidents) FILTER (age < 12) / sum(miles) FILTER (age < 12) * 1e6 AS rolling_rate,
        sum(accidents) FILTER (age > 11) / sum(miles) FILTER (age > 11) * 1e6 AS prior_rate
    FROM pairs GROUP BY ALL"""

ACCIDENT_RATE_SEASONALITY = f"""
    WITH rates AS (
        SELECT product, date_trunc('month', month_ending)::DATE AS month_start,
            {_RATE} AS accident_rate
        FROM {CLEAN} GROUP BY 1, 2),
    near AS (
        SELECT own.*, other.accident_rate AS other_rate,
            abs(date_diff('month', own.month_start, other.month_start)) AS apart
        FROM rates own JOIN rates other USING (product) WHERE apart <= 6),
    trends AS (
        SELECT product, month_start, accident_rate, month(month_start) AS season,
            if(count(*) = 13, sum(other_rate / if(apart = 6, 24, 12)), NULL) AS trend
        FROM near GROUP BY 1, 2, 3),
    effects AS (
        SELECT product, season, avg(accident_rate - trend) AS effect FROM trends GROUP BY 1, 2),
    levels AS (
        SELECT product, if(count(effect) = 12, avg(effect), NULL) AS level FROM effects GROUP BY 1)
    SELECT product, month_start, accident_rate, trend, effect - level AS seasonal,
        accident_rate - seasonal AS adjusted_rate
    FROM trends JOIN effects USING (product, season) JOIN levels USING (product)"""


def restated_totals(restated_sql: str) -> str:
    """Build SQL comparing city-month totals of the clean reports with those of `restated_sql`."""
    return f"""
        SELECT month_ending, city, coalesce(old_reports, 0) AS old_reports, old_rate,
            coalesce(reports, 0) AS reports, coalesce(accidents, 0) AS accidents,
            coalesce(miles, 0) AS miles, accident_rate
        FROM (SELECT month_ending, city, count(*) AS old_reports, {_RATE} AS old_rate
              FROM {CLEAN} GROUP BY 1, 2)
        FULL JOIN (SELECT month_ending, city, count(*) AS reports, {TOTALS}
                   FROM {restated_sql} GROUP BY 1, 2) USING (month_ending, city)"""


ACCIDENT_RESTATEMENT_JOB = restated_totals(CLEAN)
