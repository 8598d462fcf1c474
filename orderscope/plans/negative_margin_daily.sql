-- (store, day, product, margin) with VDC-fulfilled losses for more than one customer.
WITH nml AS (
    SELECT 'designated' AS basis, ol.order_sku_key, ol.order_date, ol.webstore_key, ol.product_id, oh.web_cust_num,
           CAST(ol.orig_tot_extended_amt - ol.orig_tot_cost_amt AS DECIMAL(18,2)) AS margin
    FROM order_line ol LEFT JOIN order_header oh ON oh.order_header_key = ol.order_header_key
    WHERE ol.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27' AND ol.orig_tot_extended_amt - ol.orig_tot_cost_amt < 0
      AND ol.designated_ff_channel = 'VDC'
    UNION ALL
    SELECT 'fulfilled', ol.order_sku_key, ol.order_date, ol.webstore_key, ol.product_id, oh.web_cust_num,
           CAST(ol.orig_tot_extended_amt - ol.orig_tot_cost_amt AS DECIMAL(18,2))
    FROM order_line ol LEFT JOIN order_header oh ON oh.order_header_key = ol.order_header_key
    WHERE ol.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27' AND ol.orig_tot_extended_amt - ol.orig_tot_cost_amt < 0
      AND ol.order_sku_key IN (SELECT t.order_sku_key FROM line_txn t
                               JOIN fulfillment f ON f.order_fulfill_key = t.order_fulfill_key
                               WHERE t.txn_type = 'SHIP' AND f.fulfill_channel = 'VDC')
)
SELECT webstore_key, order_date, product_id, margin, CAST(count(DISTINCT web_cust_num) AS BIGINT) AS customers
FROM nml WHERE basis = 'fulfilled'
GROUP BY webstore_key, order_date, product_id, margin
HAVING count(DISTINCT web_cust_num) > 1
ORDER BY webstore_key, order_date, product_id
