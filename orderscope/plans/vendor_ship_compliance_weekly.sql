-- Weekly drop-ship vendor scorecard (weeks start on Sunday).
WITH dl AS (
    SELECT DISTINCT t.order_sku_key, t.order_fulfill_key, t.txn_date AS alloc_date,
           CAST(CAST(t.vdc_estimated_ship_dttm AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS ship_deadline,
           CASE WHEN dayofweek(CAST(t.vdc_estimated_ship_dttm AS DATE)) = 5
                THEN CAST(CAST(t.vdc_estimated_ship_dttm AS DATE) AS TIMESTAMP) + INTERVAL 84 HOUR END AS grace_deadline,
           t.vdc_estimated_ship_dttm
    FROM line_txn t JOIN fulfillment f ON f.order_fulfill_key = t.order_fulfill_key
    WHERE t.txn_type = 'ALLOC' AND f.fulfill_channel = 'VDC'
), s AS (
    SELECT DISTINCT t.order_delivery_key, t.order_fulfill_key, t.order_sku_key
    FROM line_txn t JOIN fulfillment f ON f.order_fulfill_key = t.order_fulfill_key
    WHERE t.txn_type = 'SHIP' AND t.order_delivery_key <> -1 AND f.fulfill_channel = 'VDC'
), ots AS (
    SELECT s.order_delivery_key, s.order_fulfill_key, s.order_sku_key,
           CASE WHEN count(dl.alloc_date) = 0 THEN NULL
                ELSE min(CASE WHEN p.actual_shipped_dttm <= dl.ship_deadline THEN 1 ELSE 0 END) END AS ot,
           CASE WHEN count(dl.alloc_date) = 0 THEN NULL
                ELSE min(CASE WHEN p.actual_shipped_dttm <= dl.grace_deadline THEN 1 ELSE 0 END) END AS gr
    FROM s
    LEFT JOIN parcel p ON p.order_delivery_key = s.order_delivery_key
    LEFT JOIN dl ON dl.order_sku_key = s.order_sku_key AND dl.order_fulfill_key = s.order_fulfill_key
    GROUP BY s.order_delivery_key, s.order_fulfill_key, s.order_sku_key
), w AS (
    SELECT f.fulfill_vendor_key,
           p.actual_shipped_date - CAST(dayofweek(p.actual_shipped_date) AS INTEGER) AS week_start,
           count(*) AS shipped_lines, count(*) FILTER (WHERE ot = 1) AS on_time_lines,
           count(*) FILTER (WHERE gr = 1) AS grace_lines
    FROM ots JOIN fulfillment f ON f.order_fulfill_key = ots.order_fulfill_key
    LEFT JOIN parcel p ON p.order_delivery_key = ots.order_delivery_key
    WHERE f.fulfill_vendor_key IS NOT NULL
    GROUP BY 1, 2
), d AS (
    SELECT f.fulfill_vendor_key, a.txn_date - CAST(dayofweek(a.txn_date) AS INTEGER) AS week_start,
           sum(a.decline_units) AS declined
    FROM (SELECT DISTINCT * FROM line_txn WHERE txn_type = 'ALLOC') a
    JOIN fulfillment f ON f.order_fulfill_key = a.order_fulfill_key
    WHERE f.fulfill_vendor_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.fulfill_vendor_key, w.week_start, CAST(w.shipped_lines AS BIGINT) AS shipped_lines,
       CAST(w.on_time_lines AS BIGINT) AS on_time_lines, CAST(w.grace_lines AS BIGINT) AS grace_lines,
       CAST(w.on_time_lines AS DOUBLE) / w.shipped_lines AS on_time_rate,
       CAST(coalesce(d.declined, 0) AS BIGINT) AS declined_units
FROM w LEFT JOIN d ON d.fulfill_vendor_key = w.fulfill_vendor_key AND d.week_start = w.week_start
