-- Ship and Friday grace deadlines per vendor allocation.
WITH a AS (
    SELECT DISTINCT t.order_sku_key, t.order_fulfill_key, t.txn_date AS alloc_date,
           t.vdc_estimated_ship_dttm AS est_ship_dttm
    FROM line_txn t JOIN fulfillment f ON f.order_fulfill_key = t.order_fulfill_key
    WHERE t.txn_type = 'ALLOC' AND f.fulfill_channel = 'VDC'
)
SELECT order_sku_key, order_fulfill_key, alloc_date, est_ship_dttm,
       CAST(CAST(est_ship_dttm AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS ship_deadline,
       CASE WHEN dayofweek(CAST(est_ship_dttm AS DATE)) = 5
            THEN CAST(CAST(est_ship_dttm AS DATE) AS TIMESTAMP) + INTERVAL 84 HOUR END AS grace_deadline
FROM a
