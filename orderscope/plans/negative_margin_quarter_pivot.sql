-- Customers and worst margin of VDC-fulfilled losses in the day's fiscal-quarter column.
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
), pm AS (
    SELECT webstore_key, order_date, product_id, margin, count(DISTINCT web_cust_num) AS customers,
           CASE WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 0 AND 90 THEN '1QTR' WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 91 AND 181 THEN '2QTR' WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 182 AND 272 THEN '3QTR' WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 273 AND 363 THEN '4QTR' END AS quarter
    FROM nml WHERE basis = 'fulfilled'
    GROUP BY webstore_key, order_date, product_id, margin
)
SELECT webstore_key, order_date, product_id,
       CAST(sum(CASE WHEN quarter = '1QTR' THEN customers END) AS BIGINT) AS q1_customers,
       min(CASE WHEN quarter = '1QTR' THEN margin END) AS q1_min_margin,
       CAST(sum(CASE WHEN quarter = '2QTR' THEN customers END) AS BIGINT) AS q2_customers,
       min(CASE WHEN quarter = '2QTR' THEN margin END) AS q2_min_margin,
       CAST(sum(CASE WHEN quarter = '3QTR' THEN customers END) AS BIGINT) AS q3_customers,
       min(CASE WHEN quarter = '3QTR' THEN margin END) AS q3_min_margin,
       CAST(sum(CASE WHEN quarter = '4QTR' THEN customers END) AS BIGINT) AS q4_customers,
       min(CASE WHEN quarter = '4QTR' THEN margin END) AS q4_min_margin
FROM pm GROUP BY webstore_key, order_date, product_id
ORDER BY webstore_key, order_date, product_id
