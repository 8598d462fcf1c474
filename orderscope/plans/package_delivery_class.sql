-- Promise-range aware delivery class per shipped (parcel, fulfilment).
WITH pl AS (
    SELECT DISTINCT s.order_delivery_key, s.order_fulfill_key, s.order_sku_key
    FROM line_txn s WHERE s.txn_type = 'SHIP' AND s.order_delivery_key <> -1
), g AS (
    SELECT pl.order_delivery_key, pl.order_fulfill_key,
           min(ol.promise_date) AS promise_date,
           CASE WHEN bool_or(ol.start_promise_date IS NULL) THEN 'no-range' ELSE 'range' END AS range_type,
           min(ol.start_promise_date) AS raw_start
    FROM pl LEFT JOIN order_line ol ON ol.order_sku_key = pl.order_sku_key
    GROUP BY pl.order_delivery_key, pl.order_fulfill_key
), x AS (
    SELECT g.*, CASE WHEN range_type = 'range' THEN raw_start END AS start_promise_date,
           CASE WHEN range_type = 'range' THEN raw_start ELSE promise_date END AS lo,
           p.local_delivery_date AS d
    FROM g LEFT JOIN parcel p ON p.order_delivery_key = g.order_delivery_key
)
SELECT order_delivery_key, order_fulfill_key, promise_date, start_promise_date, range_type,
       CASE WHEN lo <= d AND d <= promise_date THEN 'Truly On-Time'
            WHEN d < lo THEN 'Truly Early'
            WHEN d > promise_date THEN 'Truly Late' END AS delivery_class,
       CAST(CASE WHEN d <= promise_date THEN 1 ELSE 0 END AS BIGINT) AS on_time,
       CAST(CASE WHEN d < promise_date THEN 1 ELSE 0 END AS BIGINT) AS early,
       CAST(CASE WHEN d > promise_date THEN 1 ELSE 0 END AS BIGINT) AS late,
       CAST(CASE WHEN lo <= d AND d <= promise_date THEN 1 ELSE 0 END AS BIGINT) AS range_on_time,
       CAST(CASE WHEN d < lo THEN 1 ELSE 0 END AS BIGINT) AS range_early
FROM x
