-- Freight per fulfilment: same-day, shipping, tips and ship-via label.
SELECT order_fulfill_key,
       CAST(sum(CASE WHEN carrier_code = 'SDAY' THEN ship_freight_amt END) AS DECIMAL(18,2)) AS same_day_freight,
       CAST(sum(CASE WHEN carrier_code <> 'SDAY' THEN ship_freight_amt END) AS DECIMAL(18,2)) AS shipping_freight,
       CAST(sum(delivery_tip_amt) AS DECIMAL(18,2)) AS tips,
       min(CASE WHEN ship_via = 'SDD' THEN 'Same Day' WHEN ship_via = 'BOPIS' THEN 'Pickup' ELSE 'Standard' END)
           AS ship_via_label
FROM freight_charge GROUP BY order_fulfill_key
