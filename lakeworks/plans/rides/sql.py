"""Reference DuckDB queries that independently compute the expected ride results for tests."""

from lakeworks.plans.clicks.sql import ACTIONS

TRIP_MONTH = "date_trunc('month', pickup_timestamp)::DATE AS trip_month"

LATEST_CHANGES = """latest AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM booking_updates WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY change_id DESC) = 1)"""
MERGED = f"""{LATEST_CHANGES},
merged AS (FROM bookings ANTI JOIN latest USING (booking_id) UNION ALL FROM latest)"""

RIDE_TABLES_PUBLISH = f"""
    WITH {ACTIONS}
    SELECT moment::DATE AS activity_date, count(*) FILTER (is_click) AS click_rows,
        count(*) FILTER (NOT is_click) AS booking_rows, count(booking_id) AS total_bookings
    FROM (
        SELECT pickup_timestamp AS moment, false AS is_click, booking_id FROM bookings
        UNION ALL SELECT moment, true, NULL FROM actions)
    GROUP BY 1"""

BOOKINGS_UPSERT = f"WITH {MERGED} FROM merged"

DAILY_BOOKINGS_REFRESH = f"""
    WITH {MERGED}
    SELECT pickup_timestamp::DATE AS trip_date,
        count(booking_id) FILTER (is_old) AS bookings_before,
        count(booking_id) FILTER (NOT is_old) AS total_bookings,
        (sum(tip_amount) FILTER (NOT is_old))::DECIMAL(22,2) AS total_tips
    FROM (SELECT *, true AS is_old FROM bookings UNION ALL SELECT *, false FROM merged)
    GROUP BY 1"""

BOOKING_VERSION_HISTORY = """
    WITH changes AS (
        SELECT DISTINCT *,
            to_json(struct_pack(*COLUMNS(* EXCLUDE (change_id, changed_at)))) AS state
        FROM booking_updates WHERE booking_id IS NOT NULL),
    versions AS (
        FROM changes
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY booking_id ORDER BY change_id))
    SELECT booking_id, (row_number() OVER log)::INT AS version, change_id, changed_at AS valid_from,
        lead(changed_at) OVER log AS valid_to, valid_to IS NULL AS is_current,
        trip_fare, tip_amount, rating_by_customer
    FROM versions WINDOW log AS (PARTITION BY booking_id ORDER BY change_id)"""

BOOKING_CHANGED_FIELDS = """
    WITH changes AS (SELECT DISTINCT * FROM booking_updates WHERE booking_id IS NOT NULL),
    cells AS (
        FROM (
            SELECT booking_id, change_id,
                COLUMNS(* EXCLUDE (booking_id, change_id, changed_at))::VARCHAR
            FROM changes
        ) UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (
            COLUMNS(* EXCLUDE (booking_id, change_id))))
        WINDOW log AS (PARTITION BY booking_id, column_name ORDER BY change_id)
        QUALIFY row_number() OVER log > 1 AND spelling IS DISTINCT FROM lag(spelling) OVER log)
    SELECT column_name, count(*) AS altered, count(*) - count(spelling) AS cleared
    FROM cells GROUP BY 1"""

BOOKING_ID_CONFLICTS = """
    SELECT booking_id, count(*) AS row_count, count(DISTINCT bookings) AS variants
    FROM bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING row_count > 1"""

BOOKINGS_PER_WEEK = """
    SELECT date_trunc('week', pickup_timestamp)::DATE AS trip_week,
        count(booking_id) AS total_bookings
    FROM bookings GROUP BY 1"""

BOOKINGS_PER_MONTH = f"""
    SELECT {TRIP_MONTH}, count(booking_id) AS total_bookings FROM bookings GROUP BY 1"""

BOOKINGS_PER_OS = """
    SELECT lower(customer_phone_os_version) AS os, count(booking_id) AS total_bookings
    FROM bookings GROUP BY 1"""

BOOKING_AMOUNTS = """
    SELECT avg(trip_fare) AS average_fare, sum(tip_amount)::DECIMAL(22,2) AS total_tips
    FROM bookings"""

BLACK_CAB_TRIPS = (
    "SELECT count(*) AS trips FROM bookings WHERE lower(cab_color) = 'black'"
)

TIPS_PER_DAY = """
    SELECT pickup_timestamp::DATE AS trip_date, sum(tip_amount)::DECIMAL(22,2) AS total_tips
    FROM bookings GROUP BY 1"""

LOW_RATINGS_PER_MONTH = f"""
    SELECT {TRIP_MONTH}, count(*) AS bookings
    FROM bookings WHERE rating_by_customer < 2 GROUP BY 1"""

BOOKINGS_PREVIEW = """
    SELECT row_number() OVER (
            ORDER BY pickup_timestamp DESC NULLS LAST, booking_id NULLS LAST,
                customer_id NULLS LAST, trip_fare NULLS LAST, currency_code NULLS LAST
        )::INT AS position,
        booking_id, customer_id, pickup_timestamp, trip_fare, currency_code
    FROM bookings QUALIFY position <= 20"""

BOOKINGS_GROWTH_TREND = """
    WITH rides AS (
        SELECT pickup_timestamp::DATE AS trip_date, booking_id
        FROM bookings WHERE booking_id IS NOT NULL AND pickup_timestamp IS NOT NULL),
    calendar AS (
        SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE
            AS trip_date
        FROM rides),
    daily AS (
        SELECT trip_date, count(booking_id) AS total_bookings
        FROM calendar LEFT JOIN rides USING (trip_date) GROUP BY trip_date)
    SELECT *, sum(total_bookings) OVER (ORDER BY trip_date)::BIGINT AS running_total,
        avg(total_bookings) OVER (ORDER BY trip_date ROWS 6 PRECEDING) AS average_7_days,
        total_bookings > coalesce(max(total_bookings) OVER (
            ORDER BY trip_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS is_record
    FROM daily"""

BOOKINGS_COLUMN_PROFILE = """
    WITH counts AS (
        SELECT name, spelling, count(*) AS n
        FROM (
            SELECT COLUMNS(*)::VARCHAR FROM (
                SELECT * REPLACE (pickup_lat + 0.0 AS pickup_lat, pickup_lon + 0.0 AS pickup_lon,
                    drop_lat + 0.0 AS drop_lat, drop_lon + 0.0 AS drop_lon)
                FROM bookings)
        ) UNPIVOT (spelling FOR name IN (COLUMNS(*)))
        GROUP BY ALL),
    total AS (SELECT count(*) FROM bookings)
    SELECT name AS column_name, (FROM total) AS row_count,
        ((FROM total) - coalesce(sum(n), 0))::BIGINT AS null_count,
        count(n) AS distinct_count, coalesce(max(n), 0) AS top_count
    FROM pragma_table_info('bookings') LEFT JOIN counts USING (name) GROUP BY name"""

RIDES_PER_CUSTOMER = (
    "SELECT customer_id, count(booking_id) AS rides FROM bookings GROUP BY 1"
)

DRIVERS_PER_CUSTOMER = """
    SELECT customer_id, count(DISTINCT driver_id) AS drivers FROM bookings GROUP BY 1"""

CUSTOMER_RETENTION_COHORTS = f"""
    WITH rides AS (
        SELECT customer_id, {TRIP_MONTH},
            min(trip_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM bookings WHERE customer_id IS NOT NULL AND pickup_timestamp IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM rides GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, trip_month)::INT AS months_since,
        count(DISTINCT customer_id) AS customers, size AS cohort_size, customers / size AS retention
    FROM rides JOIN cohorts USING (cohort_month) GROUP BY 1, 2, size"""

DRIVER_MONTHLY_SCORECARD = f"""
    SELECT *, rank() OVER (PARTITION BY trip_month ORDER BY rides DESC)::INT AS rides_rank
    FROM (
        SELECT driver_id, {TRIP_MONTH}, count(booking_id) AS rides,
            count(DISTINCT customer_id) AS customers, avg(rating_by_customer) AS average_rating,
            count(*) FILTER (rating_by_customer < 2) AS low_ratings
        FROM bookings WHERE driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL GROUP BY 1, 2)"""

DRIVER_SHIFTS = """
    WITH pickups AS (
        SELECT driver_id, pickup_timestamp AS moment, moment > INTERVAL 4 HOURS
            + lag(moment) OVER (PARTITION BY driver_id ORDER BY moment) AS rested
        FROM bookings WHERE driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (rested) OVER (PARTITION BY driver_id ORDER BY moment) AS shift
        FROM pickups)
    SELECT driver_id, min(moment) AS first_pickup, max(moment) AS last_pickup, count(*) AS rides
    FROM numbered GROUP BY driver_id, shift"""

OVERLAPPING_DRIVER_TRIPS = """
    WITH trips AS (
        SELECT driver_id, booking_id, epoch_us(pickup_timestamp) AS opens,
            epoch_us(drop_timestamp) AS closes
        FROM bookings WHERE drop_timestamp > pickup_timestamp)
    SELECT driver_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
        max(least(a.closes, b.closes) - greatest(a.opens, b.opens)) // 1000000 AS overlap_seconds
    FROM trips a JOIN trips b USING (driver_id)
    WHERE a.booking_id < b.booking_id AND a.opens < b.closes AND b.opens < a.closes
    GROUP BY ALL"""

DRIVER_CAB_FLEETS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT driver_id, nullif(cab_registration_no, '') AS cab
        FROM bookings WHERE driver_id IS NOT NULL),
    links AS (
        SELECT DISTINCT a.driver_id, b.driver_id AS partner FROM uses a JOIN uses b USING (cab)),
    reach AS (
        SELECT driver_id, driver_id AS origin FROM uses
        UNION
        SELECT partner, origin FROM reach JOIN links USING (driver_id) WHERE origin < partner),
    members AS (SELECT driver_id, min(origin) AS fleet_id FROM reach GROUP BY 1),
    fleets AS (
        SELECT fleet_id, count(DISTINCT driver_id) AS fleet_drivers,
            count(DISTINCT cab) AS fleet_cabs
        FROM members JOIN uses USING (driver_id) GROUP BY 1)
    FROM members JOIN fleets USING (fleet_id)"""

ZONE_TO_ZONE_FLOWS = """
    SELECT floor(pickup_lat * 64)::INT AS from_row, floor(pickup_lon * 64)::INT AS from_col,
        floor(drop_lat * 64)::INT AS to_row, floor(drop_lon * 64)::INT AS to_col, count(*) AS trips,
        median(epoch_us(drop_timestamp) - epoch_us(pickup_timestamp))
            FILTER (drop_timestamp > pickup_timestamp) / 1e6 AS median_seconds
    FROM bookings
    WHERE abs(pickup_lat) <= 90 AND abs(drop_lat) <= 90
        AND abs(pickup_lon) <= 180 AND abs(drop_lon) <= 180
    GROUP BY 1, 2, 3, 4"""

PICKUP_HOTSPOTS = """
    WITH RECURSIVE pickups AS (
        SELECT [floor(pickup_lat * 256)::INT, floor(pickup_lon * 256)::INT] AS cell,
            pickup_lat, pickup_lon
        FROM bookings WHERE abs(pickup_lat) <= 90 AND abs(pickup_lon) <= 180),
    dense AS (
        SELECT cell FROM pickups GROUP BY cell
        HAVING count(*) >= 3 AND count(*) * 10000 >= (SELECT count(*) FROM pickups)),
    links AS MATERIALIZED (
        SELECT a.cell, b.cell AS neighbour
        FROM dense a JOIN dense b
            ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
    reach AS (
        SELECT cell, cell AS origin FROM dense
        UNION
        SELECT neighbour, origin FROM reach JOIN links USING (cell) WHERE origin < neighbour),
    members AS (SELECT cell, min(origin) AS hotspot FROM reach GROUP BY cell)
    SELECT hotspot[1] AS cell_row, hotspot[2] AS cell_col, count(DISTINCT cell) AS cells,
        count(*) AS pickups, min(pickup_lat) AS min_lat, max(pickup_lat) AS max_lat,
        min(pickup_lon) AS min_lon, max(pickup_lon) AS max_lon
    FROM members JOIN pickups USING (cell) GROUP BY hotspot"""

# Sorted fares per group, used to validate the approximate quantiles.
SORTED_FARES = f"""
    SELECT currency_code, {TRIP_MONTH}, list(trip_fare ORDER BY trip_fare) AS fares
    FROM bookings WHERE trip_fare IS NOT NULL GROUP BY 1, 2"""

# The rows that the fare model generates predictions for.
LATER_FARES = """
    SELECT booking_id, pickup_timestamp, currency_code, trip_fare FROM bookings
    WHERE trip_fare > 0 AND currency_code IS NOT NULL AND pickup_timestamp >= '2024-02-01'
        AND abs(pickup_lat) <= 90 AND abs(drop_lat) <= 90
        AND abs(pickup_lon) <= 180 AND abs(drop_lon) <= 180"""

# The features used for customer clustering.
CUSTOMER_HABITS = """
    SELECT customer_id, count(*) AS rides,
        (max(max(pickup_timestamp::DATE)) OVER () - max(pickup_timestamp::DATE))::INT
            AS recency_days,
        count(*) FILTER (tip_amount > 0) / count(*) AS tipped_share
    FROM bookings WHERE customer_id IS NOT NULL AND pickup_timestamp IS NOT NULL GROUP BY 1"""

PEAK_CONCURRENT_RIDES = """
    WITH ride_days AS (
        SELECT pickup_timestamp, drop_timestamp,
            unnest(range(date_trunc('day', pickup_timestamp), drop_timestamp, INTERVAL 1 DAY))
                AS day
        FROM bookings WHERE drop_timestamp > pickup_timestamp),
    steps AS (
        SELECT day, greatest(pickup_timestamp, day) AS moment, 1 AS step FROM ride_days
        UNION ALL SELECT day, drop_timestamp, -1 FROM ride_days),
    levels AS (SELECT *, sum(step) OVER (PARTITION BY day ORDER BY moment) AS under_way FROM steps)
    SELECT day::DATE AS trip_date, count(*) FILTER (step = 1) AS rides,
        max(under_way)::BIGINT AS peak_rides,
        first(moment ORDER BY under_way DESC, moment) AS peak_time
    FROM levels GROUP BY day"""
