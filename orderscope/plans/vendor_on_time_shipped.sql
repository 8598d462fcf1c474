-- Vendor-shipped lines against every allocation's ship and grace deadlines.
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
)
SELECT s.order_delivery_key, s.order_fulfill_key, s.order_sku_key,
       CAST(CASE WHEN count(dl.alloc_date) = 0 THEN NULL
                 ELSE min(CASE WHEN p.actual_shipped_dttm <= dl.ship_deadline THEN 1 ELSE 0 END) END AS BIGINT)
           AS shipped_on_time,
       CAST(CASE WHEN count(dl.alloc_date) = 0 THEN NULL
                 ELSE min(CASE WHEN p.actual_shipped_dttm <= dl.grace_deadline THEN 1 ELSE 0 END) END AS BIGINT)
           AS shipped_on_time_grace
FROM s
LEFT JOIN parcel p ON p.order_delivery_key = s.order_delivery_key
LEFT JOIN dl ON dl.order_sku_key = s.order_sku_key AND dl.order_fulfill_key = s.order_fulfill_key
GROUP BY s.order_delivery_key, s.order_fulfill_key, s.order_sku_key
