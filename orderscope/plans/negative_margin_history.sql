-- Customers hit by loss-making VDC-designated lines per period, fiscal 2023.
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
), d AS (
    SELECT *, CASE WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 0 AND 90 THEN '1QTR' WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 91 AND 181 THEN '2QTR' WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 182 AND 272 THEN '3QTR' WHEN date_diff('day', DATE '2023-01-29', order_date) BETWEEN 273 AND 363 THEN '4QTR' END AS quarter FROM nml WHERE basis = 'designated'
)
SELECT webstore_key, product_id, margin,
       CAST(CASE WHEN bool_or(order_date = DATE '2024-01-27') THEN count(DISTINCT CASE WHEN order_date = DATE '2024-01-27' THEN web_cust_num END) END AS BIGINT) AS day_customers,
       CAST(CASE WHEN bool_or(quarter = '1QTR') THEN count(DISTINCT CASE WHEN quarter = '1QTR' THEN web_cust_num END) END AS BIGINT) AS q1_customers,
       CAST(CASE WHEN bool_or(quarter = '2QTR') THEN count(DISTINCT CASE WHEN quarter = '2QTR' THEN web_cust_num END) END AS BIGINT) AS q2_customers,
       CAST(CASE WHEN bool_or(quarter = '3QTR') THEN count(DISTINCT CASE WHEN quarter = '3QTR' THEN web_cust_num END) END AS BIGINT) AS q3_customers,
       CAST(CASE WHEN bool_or(quarter = '4QTR') THEN count(DISTINCT CASE WHEN quarter = '4QTR' THEN web_cust_num END) END AS BIGINT) AS q4_customers,
       CAST(count(DISTINCT web_cust_num) AS BIGINT) AS window_customers
FROM d GROUP BY webstore_key, product_id, margin
ORDER BY webstore_key, product_id, margin
