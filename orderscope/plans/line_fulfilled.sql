-- Shipped units, amount and cost per (line, fulfilment, channel), fiscal 2023.
SELECT s.order_sku_key, s.order_fulfill_key, f.fulfill_channel,
       CAST(sum(s.units) AS BIGINT) AS fulfilled_units, CAST(sum(s.amount) AS DECIMAL(18,2)) AS fulfilled_amt,
       CAST(sum(s.units * s.unit_cost) AS DECIMAL(18,2)) AS fulfilled_cost
FROM (SELECT DISTINCT * FROM line_txn WHERE txn_type = 'SHIP'
      AND txn_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27') s
JOIN fulfillment f ON f.order_fulfill_key = s.order_fulfill_key
WHERE s.order_delivery_key IN (SELECT order_delivery_key FROM parcel)
GROUP BY s.order_sku_key, s.order_fulfill_key, f.fulfill_channel
