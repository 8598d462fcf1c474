-- Delivered within 1/2/3 days per shipped (parcel, order).
WITH g AS (
    SELECT s.order_delivery_key, s.order_header_key, min(ol.order_date) AS order_date
    FROM line_txn s LEFT JOIN order_line ol ON ol.order_sku_key = s.order_sku_key
    WHERE s.txn_type = 'SHIP' AND s.order_delivery_key <> -1
    GROUP BY s.order_delivery_key, s.order_header_key
), x AS (
    SELECT g.*, CAST(date_diff('day', g.order_date, p.local_delivery_date) AS INTEGER) AS gap_days
    FROM g LEFT JOIN parcel p ON p.order_delivery_key = g.order_delivery_key
)
SELECT order_delivery_key, order_header_key, order_date, gap_days,
       CAST(CASE WHEN gap_days <= 1 THEN 1 ELSE 0 END AS BIGINT) AS delivered_1_days,
       CAST(CASE WHEN gap_days <= 2 THEN 1 ELSE 0 END AS BIGINT) AS delivered_2_days,
       CAST(CASE WHEN gap_days <= 3 THEN 1 ELSE 0 END AS BIGINT) AS delivered_3_days
FROM x
