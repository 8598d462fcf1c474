-- Child key values without a parent row, per check.
SELECT 'line_order' AS "check", order_header_key AS child_key, CAST(count(*) AS BIGINT) AS rows FROM order_line
WHERE order_header_key IS NOT NULL AND order_header_key NOT IN (SELECT order_header_key FROM order_header) GROUP BY 2
UNION ALL
SELECT 'fulfil_order', order_header_key, count(*) FROM fulfillment
WHERE order_header_key IS NOT NULL AND order_header_key NOT IN (SELECT order_header_key FROM order_header) GROUP BY 2
UNION ALL
SELECT 'txn_line', order_sku_key, count(*) FROM line_txn
WHERE order_sku_key IS NOT NULL AND order_sku_key NOT IN (SELECT order_sku_key FROM order_line) GROUP BY 2
UNION ALL
SELECT 'txn_fulfil', order_fulfill_key, count(*) FROM line_txn
WHERE order_fulfill_key IS NOT NULL AND order_fulfill_key NOT IN (SELECT order_fulfill_key FROM fulfillment) GROUP BY 2
UNION ALL
SELECT 'txn_parcel', order_delivery_key, count(*) FROM line_txn
WHERE order_delivery_key IS NOT NULL AND order_delivery_key NOT IN (SELECT order_delivery_key FROM parcel) GROUP BY 2
UNION ALL
SELECT 'freight_fulfil', order_fulfill_key, count(*) FROM freight_charge
WHERE order_fulfill_key IS NOT NULL AND order_fulfill_key NOT IN (SELECT order_fulfill_key FROM fulfillment) GROUP BY 2
