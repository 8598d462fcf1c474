-- Units, revenue, cost and margin per parcel; each line costed at its ordered units.
WITH s AS (
    SELECT DISTINCT * FROM line_txn WHERE txn_type = 'SHIP' AND order_delivery_key <> -1
), pl AS (
    SELECT order_delivery_key, order_sku_key, sum(units) AS units, sum(amount) AS revenue,
           max(unit_cost) AS unit_cost
    FROM s GROUP BY order_delivery_key, order_sku_key
), c AS (
    SELECT pl.*, round(pl.unit_cost * ol.orig_tot_units, 2) AS cost
    FROM pl LEFT JOIN order_line ol ON ol.order_sku_key = pl.order_sku_key
)
SELECT order_delivery_key, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(cost) AS DECIMAL(18,2)) AS cost,
       CAST(sum(revenue) - sum(cost) AS DECIMAL(18,2)) AS margin
FROM c GROUP BY order_delivery_key
