-- Business-day (Monday to Friday) gaps between milestones per shipped (parcel, fulfilment).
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
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', alloc_date) - ((date_diff('day', DATE '1970-01-05', alloc_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', alloc_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', click_date) - ((date_diff('day', DATE '1970-01-05', click_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', click_date) % 7 + 7) % 7, 5))) AS INTEGER) AS click_to_alloc_bdays,
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', actual_shipped_date) - ((date_diff('day', DATE '1970-01-05', actual_shipped_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', actual_shipped_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', click_date) - ((date_diff('day', DATE '1970-01-05', click_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', click_date) % 7 + 7) % 7, 5))) AS INTEGER) AS click_to_ship_bdays,
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', local_delivery_date) - ((date_diff('day', DATE '1970-01-05', local_delivery_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', local_delivery_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', click_date) - ((date_diff('day', DATE '1970-01-05', click_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', click_date) % 7 + 7) % 7, 5))) AS INTEGER) AS click_to_delivery_bdays,
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', create_date) - ((date_diff('day', DATE '1970-01-05', create_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', create_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', alloc_date) - ((date_diff('day', DATE '1970-01-05', alloc_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', alloc_date) % 7 + 7) % 7, 5))) AS INTEGER) AS alloc_to_create_bdays,
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', actual_shipped_date) - ((date_diff('day', DATE '1970-01-05', actual_shipped_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', actual_shipped_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', create_date) - ((date_diff('day', DATE '1970-01-05', create_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', create_date) % 7 + 7) % 7, 5))) AS INTEGER) AS create_to_ship_bdays,
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', pickup_date) - ((date_diff('day', DATE '1970-01-05', pickup_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', pickup_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', actual_shipped_date) - ((date_diff('day', DATE '1970-01-05', actual_shipped_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', actual_shipped_date) % 7 + 7) % 7, 5))) AS INTEGER) AS ship_to_pickup_bdays,
       CAST(abs((5 * ((date_diff('day', DATE '1970-01-05', local_delivery_date) - ((date_diff('day', DATE '1970-01-05', local_delivery_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', local_delivery_date) % 7 + 7) % 7, 5)) - (5 * ((date_diff('day', DATE '1970-01-05', pickup_date) - ((date_diff('day', DATE '1970-01-05', pickup_date) % 7 + 7) % 7)) // 7) + least((date_diff('day', DATE '1970-01-05', pickup_date) % 7 + 7) % 7, 5))) AS INTEGER) AS pickup_to_delivery_bdays
FROM m
