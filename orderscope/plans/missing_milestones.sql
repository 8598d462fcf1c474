-- Missing-milestone counters per shipped (parcel, fulfilment).
WITH pick AS (
    SELECT tracking_number, min(event_dttm) AS carrier_pickup_dttm
    FROM tracking_event
    WHERE feed = 'CARRIER' AND status_description = 'Picked up' AND order_number IS NOT NULL
    GROUP BY tracking_number
), pk AS (
    SELECT p.order_delivery_key,
           CASE WHEN p.carrier_code IN ('FDEG', 'UPSG', 'UPSN', 'USPS') THEN k.carrier_pickup_dttm END AS carrier_pickup_dttm
    FROM parcel p LEFT JOIN pick k ON k.tracking_number = p.tracking_number
), pl AS (
    SELECT DISTINCT order_delivery_key, order_fulfill_key, order_sku_key
    FROM line_txn WHERE txn_type = 'SHIP' AND order_delivery_key <> -1
), est AS (
    SELECT order_sku_key, order_fulfill_key, min(estimated_ship_dttm) AS est
    FROM line_txn WHERE txn_type = 'ALLOC' GROUP BY order_sku_key, order_fulfill_key
), g AS (
    SELECT pl.order_delivery_key, pl.order_fulfill_key, min(ol.promise_date) AS promise_date,
           min(ol.start_promise_date) AS start_promise_date, min(est.est) AS est
    FROM pl
    LEFT JOIN order_line ol ON ol.order_sku_key = pl.order_sku_key
    LEFT JOIN est ON est.order_sku_key = pl.order_sku_key AND est.order_fulfill_key = pl.order_fulfill_key
    GROUP BY pl.order_delivery_key, pl.order_fulfill_key
)
SELECT g.order_delivery_key, g.order_fulfill_key,
       CAST(g.promise_date IS NULL AS BIGINT) AS missing_promise,
       CAST(g.start_promise_date IS NULL AS BIGINT) AS missing_start_promise,
       CAST(pk.carrier_pickup_dttm IS NULL AS BIGINT) AS missing_pickup,
       CAST(p.local_delivery_date IS NULL AS BIGINT) AS missing_delivery,
       CAST(g.est IS NULL AS BIGINT) AS missing_est_ship
FROM g
LEFT JOIN parcel p ON p.order_delivery_key = g.order_delivery_key
LEFT JOIN pk ON pk.order_delivery_key = g.order_delivery_key
