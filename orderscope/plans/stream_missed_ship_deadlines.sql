-- Vendor allocations whose ship deadline passed without a shipment, over the whole ledger.
WITH promises AS (
    SELECT DISTINCT order_sku_key, order_fulfill_key, CAST(vdc_estimated_ship_dttm AS DATE) + INTERVAL 86399 SECOND AS ship_deadline,
           fulfill_vendor_number, fulfill_vendor_name
    FROM line_txn JOIN fulfillment USING (order_fulfill_key)
    WHERE txn_type = 'ALLOC' AND fulfill_channel = 'VDC' AND vdc_estimated_ship_dttm IS NOT NULL
), ships AS (
    SELECT order_sku_key, order_fulfill_key, min(txn_dttm) AS first_ship_dttm FROM line_txn WHERE txn_type = 'SHIP' GROUP BY ALL
)
SELECT order_sku_key, order_fulfill_key, ship_deadline, fulfill_vendor_number, fulfill_vendor_name, first_ship_dttm,
       (order_sku_key IN (SELECT order_sku_key FROM line_txn WHERE txn_type = 'CANCEL'))::INT AS cancelled
FROM promises LEFT JOIN ships USING (order_sku_key, order_fulfill_key)
WHERE ship_deadline < (SELECT max(txn_dttm) FROM line_txn) AND (first_ship_dttm IS NULL OR first_ship_dttm > ship_deadline)
