-- Carrier pickup per parcel, falling back to the origin scan date.
WITH pick AS (
    SELECT tracking_number, min(event_dttm) AS carrier_pickup_dttm
    FROM tracking_event
    WHERE feed = 'CARRIER' AND status_description = 'Picked up' AND order_number IS NOT NULL
    GROUP BY tracking_number
)
SELECT p.order_delivery_key,
       CASE WHEN p.carrier_code IN ('FDEG', 'UPSG', 'UPSN', 'USPS') THEN k.carrier_pickup_dttm END AS carrier_pickup_dttm,
       coalesce(CASE WHEN p.carrier_code IN ('FDEG', 'UPSG', 'UPSN', 'USPS') THEN CAST(k.carrier_pickup_dttm AS DATE) END,
                p.local_origin_scan_date) AS pickup_date,
       CAST(CASE WHEN p.carrier_code IN ('FDEG', 'UPSG', 'UPSN', 'USPS') AND k.carrier_pickup_dttm IS NOT NULL
                 THEN 0 ELSE 1 END AS BIGINT) AS pickup_missing
FROM parcel p LEFT JOIN pick k ON k.tracking_number = p.tracking_number
WHERE p.order_delivery_key <> -1
