-- Freight and tips attributed to each shipped line of a fulfilment, fiscal 2023.
WITH fr AS (
    SELECT order_fulfill_key,
           sum(CASE WHEN carrier_code = 'SDAY' THEN ship_freight_amt END) AS same_day_freight,
           sum(CASE WHEN carrier_code <> 'SDAY' THEN ship_freight_amt END) AS shipping_freight,
           sum(delivery_tip_amt) AS tips
    FROM freight_charge GROUP BY order_fulfill_key
), pairs AS (
    SELECT DISTINCT t.order_sku_key, t.order_fulfill_key, oh.order_date
    FROM line_txn t JOIN order_header oh ON oh.order_header_key = t.order_header_key
    WHERE t.txn_type = 'SHIP' AND oh.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
)
SELECT p.order_sku_key, p.order_fulfill_key, p.order_date,
       CAST(fr.same_day_freight AS DECIMAL(18,2)) AS same_day_freight,
       CAST(fr.shipping_freight AS DECIMAL(18,2)) AS shipping_freight, CAST(fr.tips AS DECIMAL(18,2)) AS tips
FROM pairs p JOIN fr ON fr.order_fulfill_key = p.order_fulfill_key
