-- Weekly carrier scorecard by ship week (weeks start on Sunday).
WITH pr AS (
    SELECT s.order_delivery_key, min(ol.promise_date) AS promise_date
    FROM (SELECT DISTINCT order_delivery_key, order_sku_key FROM line_txn
          WHERE txn_type = 'SHIP' AND order_delivery_key <> -1) s
    LEFT JOIN order_line ol ON ol.order_sku_key = s.order_sku_key
    GROUP BY s.order_delivery_key
), p AS (
    SELECT p.*, pr.promise_date,
           p.actual_shipped_date - CAST(dayofweek(p.actual_shipped_date) AS INTEGER) AS week_start,
           (p.delivery_status = 'Delivered' AND p.local_delivery_date IS NOT NULL) AS dlv
    FROM parcel p JOIN pr ON pr.order_delivery_key = p.order_delivery_key
    WHERE p.order_delivery_key <> -1 AND p.actual_shipped_date IS NOT NULL
)
SELECT carrier_code, week_start, CAST(count(*) AS BIGINT) AS shipped,
       CAST(count(*) FILTER (WHERE dlv) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE dlv AND promise_date IS NOT NULL AND local_delivery_date <= promise_date) AS BIGINT)
           AS on_time,
       CAST(avg(CASE WHEN dlv THEN date_diff('day', actual_shipped_date, local_delivery_date) END) AS DOUBLE)
           AS mean_transit_days
FROM p GROUP BY carrier_code, week_start
