-- Vendor-declined units per (line, fulfilment, reason).
SELECT order_sku_key, order_fulfill_key, reason_code, max(reason_desc) AS decline_reason_desc,
       CAST(sum(decline_units) AS BIGINT) AS declined_units
FROM (SELECT DISTINCT * FROM line_txn WHERE txn_type = 'ALLOC' AND reason_code IS NOT NULL) a
GROUP BY order_sku_key, order_fulfill_key, reason_code
