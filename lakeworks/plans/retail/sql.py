"""Independent DuckDB SQL reference implementations of the retail queries, used by the tests."""

from lakeworks.plans.clicks.sql import PAYLOAD

SIGN = "if(type IS NOT DISTINCT FROM 'ORDER', 1, -1)"


def build_item_sum_sql(item_expr: str) -> str:
    """Build SQL summing ``item_expr`` over each ``item``: 0 if none, null if any value is null."""
    values = f"[{item_expr} FOR item IN items]"
    return f"CASE WHEN list_count({values}) = len(items) THEN coalesce(list_sum({values}), 0) END"


def format_amount_sql(total: str, count: str = "1") -> str:
    """Build SQL formatting ``total / count`` to two decimals, with integer half-even rounding."""
    dividend = f"(abs({total}) * 10000)::HUGEINT"
    divisor = f"(100 * nullif({count}, 0))"
    cents = f"(({dividend} * 2 + {divisor} - 1 + {dividend} // {divisor} % 2) // (2 * {divisor}))::BIGINT"
    return f"if({total} < 0, '-', '') || format('{{:,}}.{{:02}}', {cents} // 100, {cents} % 100)"


COST = f"({build_item_sum_sql('item.quantity * item.unit_price::DECIMAL(28,4)')} * {SIGN})::DECIMAL(28,4)"

INVOICES = rf"""payloads AS MATERIALIZED (SELECT *, {PAYLOAD} AS payload FROM invoice_messages),
parsed AS MATERIALIZED (
    SELECT msg_partition, msg_offset, msg_time, msg_value,
        payload ->> 'invoice_no' AS invoice_no,
        payload ->> 'country' AS country,
        try_cast(regexp_extract(payload ->> 'timestamp',
            '^\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?$') AS TIMESTAMP)
            AS timestamp,
        payload ->> 'type' AS type,
        CASE WHEN json_type(payload -> 'items') = 'ARRAY' THEN [
            {{
                sku: item ->> 'SKU',
                title: item ->> 'title',
                unit_price: try_cast(item ->> 'unit_price' AS DECIMAL(18,4)),
                quantity: try_cast(regexp_extract(item ->> 'quantity', '^[+-]?\d+$') AS INT)
            }}
            FOR item IN json_extract(payload, '$.items[*]')] END AS items
    FROM payloads),
invoices AS (
    SELECT *, {COST} AS total_cost, ({build_item_sum_sql("item.quantity")})::BIGINT AS total_items,
        (type IS NOT DISTINCT FROM 'ORDER')::INT AS is_order,
        (type IS NOT DISTINCT FROM 'RETURN')::INT AS is_return,
        date_trunc('minute', "timestamp") AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max("timestamp") OVER () - INTERVAL 1 MINUTE AS watermark
    FROM parsed)"""

VOLUME_TEXT = format_amount_sql("sum(total_cost)")
RETURN_RATE_TEXT = format_amount_sql("sum(is_return)", "count(*)")

ARCHIVE_LINES = f"""lines AS (
    SELECT invoice_no, country, "timestamp", type, item.*,
        item.quantity * item.unit_price::DECIMAL(28,4) * {SIGN} AS worth
    FROM (SELECT *, unnest(items) AS item FROM invoice_archive)
    WHERE item.sku IS NOT NULL)"""
BASKETS = f"""{ARCHIVE_LINES},
contents AS MATERIALIZED (
    SELECT DISTINCT invoice_no, sku FROM lines WHERE type = 'ORDER' AND invoice_no IS NOT NULL),
all_baskets AS (SELECT count(DISTINCT invoice_no) FROM contents)"""

INVOICE_SUMMARY_STREAM = f"""
    WITH {INVOICES}
    SELECT invoice_no, country, "timestamp", total_cost, total_items, is_order, is_return
    FROM invoices"""

KPIS_BY_MINUTE = f"""
    WITH {INVOICES}
    SELECT window_start, window_end, count(invoice_no) AS OPM, {VOLUME_TEXT} AS total_sale_volume,
        {format_amount_sql("sum(total_cost)", "count(total_cost)")} AS average_transaction_size,
        {RETURN_RATE_TEXT} AS rate_of_return
    FROM invoices WHERE window_end <= watermark GROUP BY 1, 2"""

KPIS_BY_MINUTE_COUNTRY = f"""
    WITH {INVOICES}
    SELECT window_start, window_end, country, count(invoice_no) AS OPM,
        {VOLUME_TEXT} AS total_sale_volume, {RETURN_RATE_TEXT} AS rate_of_return
    FROM invoices WHERE window_end <= watermark GROUP BY 1, 2, 3"""

KPI_FILES_ANALYSIS = f"""
    WITH stored AS (
        SELECT *, date_trunc('hour', window_start) AS hour_start,
            replace(total_sale_volume, ',', '')::DECIMAL(38,2) AS volume
        FROM (SELECT *, true AS overall FROM ({KPIS_BY_MINUTE})
            UNION ALL BY NAME SELECT *, false AS overall FROM ({KPIS_BY_MINUTE_COUNTRY})))
    SELECT hour_start, country, count(*) AS minutes, sum(OPM)::BIGINT AS invoices,
        sum(volume) AS total_sale_volume,
        sum(volume)::DOUBLE / nullif((SELECT sum(o.volume) FROM stored o
            WHERE o.overall AND o.hour_start = s.hour_start), 0)::DOUBLE AS volume_share,
        first(window_start ORDER BY OPM DESC, window_start) AS peak_minute
    FROM stored s WHERE NOT overall GROUP BY hour_start, country"""

RETAIL_KPI_APP = f"""
    WITH {INVOICES},
    closed AS (
        SELECT window_start, count(invoice_no) AS OPM, {VOLUME_TEXT} AS total_sale_volume,
            count(DISTINCT [country]) AS country_rows, count(invoice_no) AS country_opm
        FROM invoices WHERE window_end <= watermark GROUP BY 1),
    summary AS (
        SELECT window_start, count(*) AS summary_rows, sum(total_cost) AS summary_cost
        FROM invoices GROUP BY 1)
    FROM summary LEFT JOIN closed USING (window_start)"""

KPIS_SLIDING_STREAM = f"""
    WITH {INVOICES},
    windows AS (
        SELECT * EXCLUDE (window_start, window_end),
            window_start - to_minutes(unnest(range(10))) AS window_start
        FROM invoices)
    SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, country,
        count(invoice_no) AS invoices, sum(total_cost) AS total_sale_volume,
        avg(is_return) AS rate_of_return
    FROM windows WHERE window_start + INTERVAL 10 MINUTES <= watermark GROUP BY 1, 2, 3"""

KPIS_TEN_MINUTE_REPORT = f"""
    WITH {INVOICES}
    SELECT if(grouping(country) = 1, 'all', 'country') AS scope, window_start, country,
        count(invoice_no) AS OPM, sum(total_cost) AS total_sale_volume,
        if(grouping(country) = 1, avg(total_cost), NULL) AS average_transaction_size,
        avg(is_return) AS rate_of_return
    FROM invoices WHERE "timestamp" >= '2024-04-01 12:00:00' AND "timestamp" < '2024-04-01 12:10:00'
    GROUP BY window_start, ROLLUP (country)"""

INVOICE_LATENESS_PROFILE = f"""
    WITH {INVOICES},
    hours AS (
        SELECT date_trunc('hour', msg_time) AS arrival_hour, count(*) AS messages, count(lag) AS n,
            count(*) FILTER (lag > 60) AS over_one_minute, list(lag ORDER BY lag NULLS LAST) AS lags
        FROM (SELECT *, (epoch_us(msg_time) - epoch_us("timestamp")) / 1e6 AS lag FROM invoices)
        GROUP BY 1)
    SELECT arrival_hour, messages, messages - n AS untimed, over_one_minute,
        lags[ceil(n * 0.5)::INT] AS median_lag, lags[ceil(n * 0.99)::INT] AS p99_lag,
        lags[n] AS max_lag
    FROM hours"""

INVOICE_LATENESS_LOSSES = f"""
    WITH {INVOICES},
    choices AS (
        SELECT *, msg_time >= window_end + to_minutes(lateness_minutes) AS lost
        FROM (SELECT *, unnest([0, 1, 2, 5, 15, 60]) AS lateness_minutes FROM invoices)
        WHERE window_end IS NOT NULL)
    SELECT lateness_minutes, count(*) FILTER (lost) AS lost_invoices, avg(lost::INT) AS lost_share,
        sum(total_cost) FILTER (lost) AS lost_volume
    FROM choices GROUP BY 1"""

INVOICE_NUMBER_CONFLICTS = """
    SELECT invoice_no, count(*) AS row_count, count(DISTINCT invoice_archive) AS variants
    FROM invoice_archive WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING row_count > 1"""

INVOICE_LINE_ITEMS = f"""
    WITH {INVOICES}
    SELECT msg_partition, msg_offset, line_no::INT AS line_no, invoice_no, country, "timestamp",
        type, item.*,
        (item.quantity * item.unit_price::DECIMAL(28,4) * {SIGN})::DECIMAL(28,4) AS line_cost
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line_no FROM parsed)"""

INVOICE_ARCHIVE_MERGE = f"""
    WITH {INVOICES},
    added AS (
        FROM parsed ANTI JOIN invoice_archive USING (invoice_no) WHERE invoice_no IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY invoice_no ORDER BY msg_time, msg_partition, msg_offset) = 1)
    SELECT invoice_no, country, "timestamp", type, len(items)::INT AS item_lines,
        {COST} AS total_cost, msg_time IS NOT NULL AS is_new
    FROM (FROM invoice_archive UNION ALL BY NAME FROM added)"""

KPIS_BY_SEASON = f"""
    WITH periods AS (
        SELECT invoice_no, type, {COST} AS cost,
            unnest(['month', 'weekday', 'hour']) AS period_kind,
            unnest([strftime("timestamp", '%Y%m')::INT, isodow("timestamp"), hour("timestamp")])
                ::INT AS period
        FROM invoice_archive WHERE "timestamp" IS NOT NULL)
    SELECT period_kind, period, count(invoice_no) AS invoices, sum(cost) AS total_sale_volume,
        avg(cost) AS average_transaction_size,
        count(*) FILTER (type = 'RETURN') / count(*) AS rate_of_return
    FROM periods GROUP BY 1, 2"""

PRODUCT_RETURN_RATES = f"""
    WITH {ARCHIVE_LINES}
    SELECT sku, sum(if(type = 'ORDER', quantity, 0))::BIGINT AS units_sold,
        sum(if(type = 'RETURN', quantity, 0))::BIGINT AS units_returned,
        units_returned / nullif(units_sold + units_returned, 0) AS return_rate,
        coalesce(sum(worth), 0) AS net_sales
    FROM lines WHERE type IN ('ORDER', 'RETURN') AND quantity IS NOT NULL GROUP BY sku"""

TOP_PRODUCTS_BY_COUNTRY = f"""
    WITH {ARCHIVE_LINES},
    sales AS (
        SELECT country, date_trunc('month', "timestamp")::DATE AS sales_month, sku,
            sum(worth) AS net_sales
        FROM lines WHERE "timestamp" IS NOT NULL AND worth IS NOT NULL GROUP BY ALL)
    SELECT country, sales_month,
        row_number() OVER (PARTITION BY country, sales_month ORDER BY net_sales DESC, sku)::INT
            AS position,
        sku, net_sales
    FROM sales QUALIFY position <= 5"""

PRODUCT_PAIR_AFFINITY = f"""
    WITH {BASKETS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS own FROM contents)
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
        a.own AS baskets_a, b.own AS baskets_b,
        count(*) * (FROM all_baskets) / (a.own * b.own) AS lift
    FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.sku < b.sku
    GROUP BY a.sku, b.sku, a.own, b.own HAVING count(*) >= 3"""

FREQUENT_BASKETS = f"""
    WITH RECURSIVE {BASKETS},
    threshold AS (SELECT greatest(5, (FROM all_baskets) * 0.005)),
    singles AS MATERIALIZED (
        SELECT sku, list(invoice_no) AS holders FROM contents
        GROUP BY sku HAVING count(*) >= (FROM threshold)),
    itemsets AS (
        SELECT [sku] AS skus, holders FROM singles
        UNION ALL
        SELECT list_append(skus, sku), list_intersect(i.holders, s.holders)
        FROM itemsets i JOIN singles s ON sku > skus[-1]
        WHERE len(list_intersect(i.holders, s.holders)) >= (FROM threshold))
    SELECT skus, len(skus)::INT AS set_size, len(holders) AS baskets,
        len(holders) / (FROM all_baskets) AS support
    FROM itemsets"""

# Exact counts used to validate the frequent-items sketch.
EXACT_PRODUCT_LINES = (
    f"WITH {ARCHIVE_LINES} SELECT sku, count(*) AS lines FROM lines GROUP BY sku"
)

# Actual daily volumes used to evaluate the forecast.
DAILY_COUNTRY_VOLUME = f"""
    SELECT country AS series, "timestamp"::DATE AS date, sum(cost)::DOUBLE AS value
    FROM (SELECT *, {COST} AS cost FROM invoice_archive)
    WHERE country IS NOT NULL AND "timestamp" IS NOT NULL AND cost IS NOT NULL GROUP BY ALL"""
