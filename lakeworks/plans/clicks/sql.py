"""Independent DuckDB SQL implementations of the clickstream queries, used as test oracles."""

from lakeworks.plans.clicks.messages import BOOKING_FLOW

# ``msg_value`` parsed as JSON, or null if it is not a valid JSON object.
PAYLOAD = """CASE WHEN try(json_type(decode(msg_value, 'replace'))) = 'OBJECT'
    THEN decode(msg_value, 'replace')::JSON END"""

CLICKS = rf"""payloads AS MATERIALIZED (SELECT *, {PAYLOAD} AS payload FROM click_messages),
clicks AS (
    SELECT msg_value, msg_key, msg_time,
        try_cast(regexp_extract(payload ->> 'customer_id', '^[+-]?\d+$') AS BIGINT) AS customer_id,
        payload ->> 'app_version' AS app_version,
        payload ->> 'OS_version' AS OS_version,
        try_cast(regexp_extract(payload ->> 'lat', '^[-+.\deE]+$') AS FLOAT) AS lat,
        try_cast(regexp_extract(payload ->> 'lon', '^[-+.\deE]+$') AS FLOAT) AS lon,
        payload ->> 'page_id' AS page_id,
        payload ->> 'button_id' AS button_id,
        payload ->> 'is_button_click' AS is_button_click,
        payload ->> 'is_page_view' AS is_page_view,
        payload ->> 'is_scroll_up' AS is_scroll_up,
        payload ->> 'is_scroll_down' AS is_scroll_down,
        coalesce(payload ->> 'timestamp', payload ->> ('timestamp' || chr(10)))[:19] AS timestamp
    FROM payloads)"""

CLICK_TIME = r"""try_strptime(
    regexp_extract("timestamp", '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')"""

ACTIONS = f"""{CLICKS},
actions AS MATERIALIZED (
    SELECT customer_id, {CLICK_TIME} AS moment, lower(OS_version) AS os, page_id, msg_time,
        lower(is_scroll_down) = 'yes' AS scrolls,
        lower(is_page_view) = 'yes' AS is_view,
        is_view AND page_id = '{BOOKING_FLOW.page_id}' AS is_visit,
        lower(is_button_click) = 'yes' AND button_id = '{BOOKING_FLOW.button_id}' AS is_press
    FROM clicks),
attributable AS (FROM actions WHERE customer_id IS NOT NULL AND moment IS NOT NULL)"""

CONVERSION = """count(*) FILTER (is_visit) AS visits, count(*) FILTER (is_press) AS presses,
    presses / nullif(visits, 0) AS conversion_ratio"""

CLICKSTREAM_FLATTEN = (
    f"WITH {CLICKS} SELECT * EXCLUDE (msg_value, msg_key, msg_time) FROM clicks"
)

CLICK_PAYLOAD_KEY_AUDIT = f"""
    WITH {CLICKS},
    fields AS (
        SELECT msg_time, payload ->> 'app_version' AS app_version,
            unnest(coalesce(list_distinct(json_keys(payload)), [NULL])) AS field_name
        FROM payloads)
    SELECT app_version, field_name, count(*) AS messages,
        min(msg_time) AS first_seen, max(msg_time) AS last_seen,
        coalesce(field_name IN ('customer_id', 'app_version', 'OS_version', 'lat', 'lon', 'page_id',
            'button_id', 'is_button_click', 'is_page_view', 'is_scroll_up', 'is_scroll_down',
            'timestamp'), false) AS is_expected
    FROM fields GROUP BY app_version, field_name"""

CLICK_TOPIC_HEALTH = """
    SELECT msg_partition, count(*) AS messages,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
        count(*) FILTER (coalesce(octet_length(msg_value), 0) = 0) AS empty_payloads,
        max(same_key) AS top_key_messages
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS same_key,
            msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                AS gap
        FROM click_messages)
    GROUP BY msg_partition"""

CONVERSION_PER_CUSTOMER = f"""
    WITH {ACTIONS} SELECT customer_id, {CONVERSION} FROM actions GROUP BY customer_id"""

CONVERSION_OVERALL = f"WITH {ACTIONS} SELECT {CONVERSION} FROM actions"

CONVERSION_BY_HOUR_STREAM = f"""
    WITH {ACTIONS}
    SELECT date_trunc('hour', moment) AS hour_start, os, count(*) AS click_count, {CONVERSION}
    FROM actions WHERE moment IS NOT NULL GROUP BY 1, 2"""

BOOKING_FUNNEL_BY_DAY = f"""
    WITH {ACTIONS},
    steps AS (
        SELECT *, moment::DATE AS activity_date,
            min(moment) FILTER (is_visit) OVER (PARTITION BY customer_id, moment::DATE) AS visit
        FROM attributable),
    customer_days AS (
        SELECT customer_id, activity_date, visit,
            min(moment) FILTER (is_press AND moment >= visit) AS press
        FROM steps GROUP BY 1, 2, 3)
    SELECT activity_date, count(*) AS active, count(visit) AS visited, count(press) AS pressed,
        count(*) FILTER (EXISTS (
            FROM bookings b
            WHERE b.customer_id = c.customer_id AND pickup_timestamp::DATE = activity_date
                AND pickup_timestamp >= press)) AS rode
    FROM customer_days c GROUP BY activity_date"""

RIDE_PRESS_ATTRIBUTION = f"""
    WITH {ACTIONS},
    rides AS (
        SELECT booking_id, customer_id, pickup_timestamp, (
            SELECT max(moment) FROM attributable a
            WHERE is_press AND a.customer_id = b.customer_id
                AND moment BETWEEN pickup_timestamp - INTERVAL 30 MINUTES AND pickup_timestamp
        ) AS press_time
        FROM bookings b)
    SELECT *, (epoch_us(pickup_timestamp) - epoch_us(press_time)) // 1000000 AS wait_seconds
    FROM rides"""

IOS_USERS = f"""
    WITH {ACTIONS} SELECT count(DISTINCT customer_id) AS users FROM actions WHERE os = 'ios'"""

CUSTOMER_PROFILE = f"""
    WITH {ACTIONS}
    SELECT customer_id, count(booking_id) AS rides, count(DISTINCT driver_id) AS drivers,
        min(pickup_timestamp) AS first_pickup, max(pickup_timestamp) AS last_pickup,
        count(is_click) AS click_count, count(*) FILTER (is_press) AS presses,
        max(moment) AS last_click,
        first(os ORDER BY moment DESC, os) FILTER (moment IS NOT NULL AND os IS NOT NULL) AS last_os
    FROM (FROM bookings UNION ALL BY NAME SELECT *, true AS is_click FROM actions)
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

PAGE_TRANSITIONS = f"""
    WITH {ACTIONS},
    page_views AS (
        SELECT DISTINCT customer_id, moment, page_id
        FROM attributable WHERE is_view AND page_id IS NOT NULL),
    moves AS (
        SELECT page_id AS from_page,
            CASE WHEN lead(moment) OVER path <= moment + INTERVAL 30 MINUTES
                THEN lead(page_id) OVER path END AS to_page
        FROM page_views WINDOW path AS (PARTITION BY customer_id ORDER BY moment, page_id))
    SELECT from_page, to_page, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM moves GROUP BY from_page, to_page"""

PAGE_ENGAGEMENT = f"""
    WITH {ACTIONS},
    page_views AS (
        SELECT *, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment, page_id) AS next,
            least(next, moment + INTERVAL 30 MINUTES) AS ends
        FROM (SELECT DISTINCT customer_id, moment, page_id
            FROM attributable WHERE is_view AND page_id IS NOT NULL))
    SELECT page_id, count(*) AS views, count(DISTINCT customer_id) AS viewers,
        count(*) FILTER (EXISTS (
            FROM attributable a
            WHERE scrolls AND a.customer_id = v.customer_id AND a.page_id = v.page_id
                AND a.moment >= v.moment AND a.moment < v.ends)) AS scrolled_views,
        median(epoch(next - moment)) FILTER (next = ends) AS median_dwell_seconds
    FROM page_views v GROUP BY page_id"""

BUTTON_CLICK_THROUGH = f"""
    WITH {CLICKS},
    pressed AS (FROM clicks WHERE lower(is_button_click) = 'yes' AND button_id IS NOT NULL)
    SELECT *, presses / nullif(visits, 0) AS click_through_rate FROM (
        SELECT page_id, button_id,
            (SELECT count(*) FROM clicks c
                WHERE c.page_id = p.page_id AND lower(c.is_page_view) = 'yes') AS visits,
            count(*) AS presses,
            (SELECT count(*) FROM pressed q WHERE q.button_id = p.button_id) AS all_presses
        FROM pressed p WHERE page_id IS NOT NULL GROUP BY page_id, button_id)"""

# Exact counts for validating the sketch-based estimates.
EXACT_ACTIVE_USERS = f"""
    WITH {ACTIONS}
    SELECT period_kind, date_trunc(period_kind, moment)::DATE AS period_start, os,
        count(*) AS click_count, count(DISTINCT customer_id) AS users
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM attributable)
    GROUP BY ALL"""

# Ground truth for model evaluation: all clicks with a customer ID and a timestamp.
ATTRIBUTABLE_ACTIONS = f"WITH {ACTIONS} FROM attributable"
