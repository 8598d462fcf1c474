-- Orders shipped in more than one parcel, fiscal 2023.
SELECT s.order_header_key, CAST(count(DISTINCT s.order_delivery_key) AS BIGINT) AS package_count,
       CASE WHEN count(DISTINCT s.order_delivery_key) > 1 THEN 'Y' ELSE 'N' END AS split_shipment
FROM line_txn s
WHERE s.txn_type = 'SHIP' AND s.order_delivery_key <> -1
  AND s.order_sku_key IN (SELECT order_sku_key FROM order_line
                          WHERE order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27')
  AND s.order_fulfill_key IN (SELECT order_fulfill_key FROM fulfillment
                              WHERE fulfill_channel IN ('VDC', 'SFS', 'DC', 'RDC'))
GROUP BY s.order_header_key
