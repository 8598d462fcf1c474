-- Parcel delivery status after the partner's DELIVERED feed.
WITH shipped AS (
    SELECT DISTINCT order_delivery_key, order_header_key FROM line_txn
    WHERE txn_type = 'SHIP' AND order_delivery_key <> -1
), m AS (
    SELECT p.order_delivery_key, min(e.event_dttm) AS partner_dttm
    FROM parcel p
    JOIN shipped s ON s.order_delivery_key = p.order_delivery_key
    JOIN order_header oh ON oh.order_header_key = s.order_header_key
    JOIN tracking_event e ON e.feed = 'PARTNER' AND e.status_description = 'DELIVERED'
         AND e.tracking_number = p.tracking_number AND upper(e.actual_carrier) = p.carrier_code
         AND e.order_number = CAST(oh.web_ord_num AS VARCHAR)
    GROUP BY p.order_delivery_key
)
SELECT p.order_delivery_key,
       CASE WHEN m.partner_dttm IS NOT NULL THEN 'D' ELSE p.delivery_status_cd END AS delivery_status_cd,
       CASE WHEN m.partner_dttm IS NOT NULL THEN 'Delivered' ELSE p.delivery_status END AS delivery_status,
       CASE WHEN m.partner_dttm IS NOT NULL THEN coalesce(p.local_delivery_date, CAST(m.partner_dttm AS DATE))
            ELSE p.local_delivery_date END AS local_delivery_date,
       CAST(CASE WHEN m.partner_dttm IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS partner_confirmed
FROM parcel p LEFT JOIN m ON m.order_delivery_key = p.order_delivery_key
WHERE p.order_delivery_key <> -1
  AND p.order_delivery_key IN (SELECT order_delivery_key FROM shipped)
