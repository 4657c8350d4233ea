"""Independent DuckDB SQL implementations of the ATM queries, used as references in tests."""

TRANSACTION_TIME = """
    CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 THEN try_strptime(
        lpad(year::VARCHAR, 4, '0') || '/' || month[:3] || '/' || day || '/' || hour, '%Y/%b/%d/%H')
    END"""
TIMED = (
    f"timed AS (SELECT *, {TRANSACTION_TIME} AS full_date_time FROM atm_transactions)"
)

ADDRESS = (
    "atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon"
)
DATE_PARTS = "year, full_date_time, month, day, hour, weekday"
MEASURES = """atm_status, currency, service, transaction_amount, message_code, message_text,
    rain_3h, clouds_all, weather_id, weather_main, weather_description"""


def order_nulls_first(columns: str) -> str:
    """Build an ascending, nulls-first ORDER BY list from comma-separated column names."""
    return ", ".join(f"{name.strip()} NULLS FIRST" for name in columns.split(","))


# CTE that adds the surrogate keys of the four dimensions to ``timed``.
KEYED = f"""keyed AS (
    SELECT *,
        dense_rank() OVER (ORDER BY {order_nulls_first(f"atm_id, atm_manufacturer, {ADDRESS}")})::INT
            AS machine_id,
        dense_rank() OVER (ORDER BY {order_nulls_first(ADDRESS)})::INT AS location_id,
        dense_rank() OVER (ORDER BY {order_nulls_first(DATE_PARTS)})::INT AS date_id,
        dense_rank() OVER (ORDER BY card_type NULLS FIRST)::INT AS card_type_id
    FROM timed)"""

# Splits ``line_text`` into a list of unquoted CSV fields.
LINE_FIELDS = """
    CASE WHEN trim(line_text, ' ') = '' THEN [] ELSE [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)]
    END"""

ATM_DIM_LOCATION = f"""
    WITH {TIMED}, {KEYED}
    SELECT DISTINCT location_id, atm_location AS location, atm_streetname AS streetname,
        atm_street_number AS street_number, atm_zipcode AS zipcode, atm_lat AS lat, atm_lon AS lon
    FROM keyed"""

ATM_DIM_CARD_TYPE = (
    f"WITH {TIMED}, {KEYED} SELECT DISTINCT card_type_id, card_type FROM keyed"
)

ATM_DIM_DATE = f"""
    WITH {TIMED}, {KEYED}
    SELECT DISTINCT date_id, full_date_time, year, month, day, hour, weekday FROM keyed"""

ATM_DIM_MACHINE = f"""
    WITH {TIMED}, {KEYED}
    SELECT DISTINCT machine_id AS atm_id, keyed.atm_id AS atm_number, atm_manufacturer,
        location_id AS atm_location_id
    FROM keyed"""

TABLE_SIZES = """sizes AS (
    SELECT 'dim_location' AS name, count(DISTINCT location_id) AS size FROM keyed
    UNION ALL SELECT 'dim_atm', count(DISTINCT machine_id) FROM keyed
    UNION ALL SELECT 'dim_date', count(DISTINCT date_id) FROM keyed
    UNION ALL SELECT 'dim_card_type', count(DISTINCT card_type_id) FROM keyed)"""

ATM_WAREHOUSE_LOAD = f"""
    WITH {TIMED}, {KEYED}, {TABLE_SIZES}
    SELECT name AS table_name, size AS row_count, size AS distinct_keys, size AS max_key,
        0::BIGINT AS orphan_rows, amount::BIGINT AS total_amount
    FROM (
        SELECT *, NULL AS amount FROM sizes
        UNION ALL SELECT 'fact_atm_trans', count(*), sum(transaction_amount) FROM keyed)"""

ATM_STAGE_COUNT_AUDIT = f"""
    WITH {TIMED}, {KEYED}, {TABLE_SIZES}
    SELECT *, expected = actual AS ok FROM (
        SELECT name AS stage, size AS expected, size AS actual FROM sizes
        UNION ALL
        SELECT unnest(['fact_location', 'fact_atm', 'fact_date', 'fact_card_type', 'fact_final']),
            count(*), count(*)
        FROM keyed
        UNION ALL
        SELECT 'fact_atm_without_address', (SELECT count(*) FROM keyed), count(*)
        FROM atm_transactions
        LEFT JOIN (SELECT DISTINCT machine_id, atm_id, atm_manufacturer FROM keyed)
            USING (atm_id, atm_manufacturer))"""

ATM_STAR_ANALYSIS = """
    SELECT atm_location AS location, atm_manufacturer, weekday, card_type,
        count(*) AS transactions, sum(transaction_amount)::BIGINT AS total_amount
    FROM atm_transactions WHERE service = 'Withdrawal' GROUP BY ALL"""

ATM_EXTRACT_VALIDATION = rf"""
    WITH lines AS (SELECT line_id, {LINE_FIELDS} AS fields FROM atm_extract),
    cells AS (
        SELECT line_id, unnest(fields) AS cell, generate_subscripts(fields, 1) - 1 AS cid
        FROM lines WHERE len(fields) = 34),
    mistyped AS (
        SELECT line_id, arg_min(name, cid) AS bad_column
        FROM cells JOIN pragma_table_info('atm_transactions') USING (cid)
        WHERE cell <> '' AND NOT CASE type
            WHEN 'INTEGER' THEN regexp_full_match(cell, '[+-]?\d+')
                AND try_cast(cell AS INT) IS NOT NULL
            WHEN 'DOUBLE' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            ELSE true END
        GROUP BY line_id),
    parts AS (
        SELECT line_id, len(fields)::INT AS field_count, try_cast(fields[1] AS INT) AS year,
            fields[2] AS month, try_cast(fields[3] AS INT) AS day,
            try_cast(fields[5] AS INT) AS hour
        FROM lines)
    SELECT line_id,
        CASE WHEN field_count = 0 THEN 'blank'
            WHEN field_count <> 34 THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_type'
            WHEN {TRANSACTION_TIME} IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict,
        field_count, bad_column
    FROM parts LEFT JOIN mistyped USING (line_id)"""

ATM_VOLUME_ROLLUP = f"""
    WITH {TIMED}
    SELECT (4 - bit_count(grouping(currency, atm_location, atm_id, month_start)))::INT AS level,
        currency, atm_location, atm_id, month_start, count(*) AS transactions,
        sum(transaction_amount)::BIGINT AS total_amount, avg(transaction_amount) AS average_amount
    FROM (SELECT *, date_trunc('month', full_date_time)::DATE AS month_start FROM timed)
    GROUP BY currency, ROLLUP (atm_location, atm_id, month_start)"""

INACTIVITY = """count(*) AS transactions,
    count(*) FILTER (lower(atm_status) = 'inactive') AS inactive_transactions,
    inactive_transactions / transactions AS inactive_share"""

ATM_MOST_INACTIVE_MACHINES = f"""
    SELECT row_number() OVER (ORDER BY inactive_transactions DESC, atm_id)::INT AS position, *
    FROM (SELECT atm_id, {INACTIVITY} FROM atm_transactions GROUP BY atm_id)
    WHERE atm_id IS NOT NULL AND inactive_transactions > 0
    QUALIFY position <= 10"""

ATM_INACTIVE_BY_WEATHER = f"""
    SELECT *, inactive_share
        / nullif(sum(inactive_transactions) OVER maker / sum(transactions) OVER maker, 0)
        AS relative_rate
    FROM (SELECT atm_manufacturer, weather_main, {INACTIVITY} FROM atm_transactions GROUP BY 1, 2)
    WINDOW maker AS (PARTITION BY atm_manufacturer)"""

ATM_PEAK_HOURS = f"""
    WITH {TIMED},
    hours AS (
        SELECT atm_id, if(isodow(full_date_time) > 5, 'weekend', 'workday') AS day_kind, hour,
            count(*) AS n
        FROM timed WHERE atm_id IS NOT NULL AND full_date_time IS NOT NULL GROUP BY ALL)
    SELECT atm_id, day_kind, sum(n)::BIGINT AS transactions,
        first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_transactions
    FROM hours GROUP BY ALL"""

ATM_FAULT_NOTICES = f"""
    WITH {TIMED}
    SELECT atm_manufacturer, message_code, count(*) AS notices, count(DISTINCT atm_id) AS machines,
        count(*) FILTER (lower(atm_status) = 'inactive') AS while_inactive,
        min(full_date_time) AS first_seen, max(full_date_time) AS last_seen
    FROM timed WHERE message_code IS NOT NULL GROUP BY ALL"""

ATM_OUTAGE_EPISODES = f"""
    WITH {TIMED},
    hours AS (
        SELECT atm_id, full_date_time, min(lower(atm_status)) = 'inactive' AS down, count(*) AS n
        FROM timed
        WHERE atm_id IS NOT NULL AND full_date_time IS NOT NULL
            AND lower(atm_status) IN ('active', 'inactive')
        GROUP BY ALL)
    SELECT d.atm_id, min(d.full_date_time) AS first_hour, max(d.full_date_time) AS last_hour,
        count(*) AS down_hours, sum(d.n)::BIGINT AS transactions, u.full_date_time AS recovered_at
    FROM (FROM hours WHERE down) d ASOF LEFT JOIN (FROM hours WHERE NOT down) u
        ON d.atm_id = u.atm_id AND d.full_date_time < u.full_date_time
    GROUP BY d.atm_id, u.full_date_time"""

PLACED = "atm_id IS NOT NULL AND abs(atm_lat) <= 90 AND abs(atm_lon) <= 180"

ATM_ADDRESS_HISTORY = f"""
    WITH {TIMED},
    hours AS (
        SELECT atm_id, full_date_time AS valid_from, min([atm_lat, atm_lon]) AS place
        FROM timed WHERE {PLACED} AND full_date_time IS NOT NULL GROUP BY ALL),
    moves AS (
        FROM hours
        QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY atm_id ORDER BY valid_from))
    SELECT atm_id, (row_number() OVER stays)::INT AS version, place[1] AS atm_lat,
        place[2] AS atm_lon, valid_from, lead(valid_from) OVER stays AS valid_to
    FROM moves WINDOW stays AS (PARTITION BY atm_id ORDER BY valid_from)"""

ATM_NEAREST_ALTERNATIVE = f"""
    WITH places AS (
        SELECT atm_id, radians(atm_lat) AS lat, radians(atm_lon) AS lon
        FROM atm_transactions WHERE {PLACED} GROUP BY atm_id, atm_lat, atm_lon
        QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY count(*) DESC, lat, lon) = 1),
    ways AS (
        SELECT a.atm_id, b.atm_id AS other, round(2 * 6371000 * asin(sqrt(least(1,
            sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
        ))))::INT AS metres
        FROM places a JOIN places b ON a.atm_id <> b.atm_id)
    SELECT atm_id, count(other) AS nearby, first(other ORDER BY metres, other) AS nearest_atm_id,
        min(metres) AS distance_m
    FROM places LEFT JOIN (FROM ways WHERE metres <= 10000) USING (atm_id) GROUP BY atm_id"""

# Actual daily withdrawals, used as ground truth to evaluate the forecast.
DAILY_CASH_DEMAND = f"""
    WITH {TIMED}
    SELECT atm_id AS series, full_date_time::DATE AS date, sum(transaction_amount)::DOUBLE AS value
    FROM timed
    WHERE atm_id IS NOT NULL AND full_date_time IS NOT NULL
        AND transaction_amount > 0 AND service = 'Withdrawal'
    GROUP BY ALL"""

# The fact table without trans_id, whose order within a card type is unspecified.
UNNUMBERED_FACTS = f"""
    WITH {TIMED}, {KEYED}
    SELECT machine_id AS atm_id, location_id AS weather_loc_id, date_id, card_type_id, {MEASURES}
    FROM keyed"""

# The rows scored by the risk model.
LATER_READINGS = f"""
    WITH {TIMED}
    SELECT atm_id, full_date_time, lower(atm_status) = 'inactive' AS is_inactive FROM timed
    WHERE atm_id IS NOT NULL AND full_date_time >= '2023-10-01'
        AND lower(atm_status) IN ('active', 'inactive')"""
