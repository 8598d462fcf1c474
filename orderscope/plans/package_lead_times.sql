-- Absolute day gaps between milestones per shipped (parcel, fulfilment).
WITH pick AS (
    SELECT tracking_number, min(event_dttm) AS carrier_pickup_dttm
    FROM tracking_event
    WHERE feed = 'CARRIER' AND status_description = 'Picked up' AND order_number IS NOT NULL
    GROUP BY tracking_number
), pk AS (
    SELECT p.order_delivery_key,
           coalesce(CASE WHEN p.carrier_code IN ('FDEG', 'UPSG', 'UPSN', 'USPS') THEN CAST(k.carrier_pickup_dttm AS DATE) END,
                    p.local_origin_scan_date) AS pickup_date
    FROM parcel p LEFT JOIN pick k ON k.tracking_number = p.tracking_number
    WHERE p.order_delivery_key <> -1
), fa AS (
    SELECT order_sku_key, min(txn_date) AS alloc_date FROM line_txn WHERE txn_type = 'ALLOC' GROUP BY order_sku_key
), pairs AS (
    SELECT DISTINCT order_delivery_key, order_fulfill_key, order_sku_key, order_header_key
    FROM line_txn WHERE txn_type = 'SHIP' AND order_delivery_key <> -1
), g AS (
    SELECT pr.order_delivery_key, pr.order_fulfill_key, min(ol.order_date) AS order_date,
           min(ol.promise_date) AS promise_date, min(ol.start_promise_date) AS start_promise_date,
           min(oh.order_placed_dttm) AS click_dttm, min(fa.alloc_date) AS alloc_date
    FROM pairs pr
    LEFT JOIN order_line ol ON ol.order_sku_key = pr.order_sku_key
    LEFT JOIN order_header oh ON oh.order_header_key = pr.order_header_key
    LEFT JOIN fa ON fa.order_sku_key = pr.order_sku_key
    GROUP BY pr.order_delivery_key, pr.order_fulfill_key
), m AS (
    SELECT g.*, CAST(g.click_dttm AS DATE) AS click_date, f.distribution_create_dttm,
           CAST(f.distribution_create_dttm AS DATE) AS create_date,
           p.actual_shipped_date, p.local_delivery_date, pk.pickup_date
    FROM g
    LEFT JOIN fulfillment f ON f.order_fulfill_key = g.order_fulfill_key
    LEFT JOIN parcel p ON p.order_delivery_key = g.order_delivery_key
    LEFT JOIN pk ON pk.order_delivery_key = g.order_delivery_key
)
SELECT order_delivery_key, order_fulfill_key,
       CAST(abs(date_diff('day', order_date, promise_date)) AS INTEGER) AS order_to_promise_days,
       CAST(abs(date_diff('day', order_date, start_promise_date)) AS INTEGER) AS order_to_start_promise_days,
       CAST(abs(date_diff('day', order_date, local_delivery_date)) AS INTEGER) AS order_to_delivery_days,
       CAST(abs(date_diff('day', order_date, pickup_date)) AS INTEGER) AS order_to_pickup_days,
       CAST(abs(date_diff('day', click_date, alloc_date)) AS INTEGER) AS click_to_alloc_days,
       CAST(abs(date_diff('day', click_date, actual_shipped_date)) AS INTEGER) AS click_to_ship_days,
       CAST(abs(date_diff('day', click_date, local_delivery_date)) AS INTEGER) AS click_to_delivery_days,
       CAST(abs(date_diff('day', alloc_date, create_date)) AS INTEGER) AS alloc_to_create_days,
       CAST(abs(date_diff('day', create_date, actual_shipped_date)) AS INTEGER) AS create_to_ship_days,
       CAST(abs(date_diff('day', create_date, local_delivery_date)) AS INTEGER) AS create_to_delivery_days,
       CAST(abs(date_diff('day', actual_shipped_date, pickup_date)) AS INTEGER) AS ship_to_pickup_days,
       CAST(abs(date_diff('day', actual_shipped_date, local_delivery_date)) AS INTEGER) AS ship_to_delivery_days,
       CAST(abs(date_diff('day', pickup_date, local_delivery_date)) AS INTEGER) AS pickup_to_delivery_days,
       CAST(abs(date_diff('day', promise_date, local_delivery_date)) AS INTEGER) AS promise_to_delivery_days,
       CAST(abs(date_diff('minute', date_trunc('minute', click_dttm), date_trunc('minute', distribution_create_dttm))) AS BIGINT)
           AS click_to_create_minutes
FROM m
