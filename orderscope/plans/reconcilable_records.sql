-- Purchase hits and orders taking part in reconciliation, 2024-01-01 .. 2024-01-21.
SELECT DISTINCT 'hit' AS side, hit_id AS record_id, _order_id AS order_id, _webstore_key AS webstore_key,
       tran_date AS record_date
FROM site_hit
WHERE tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21' AND post_purchaseid IS NOT NULL AND duplicate_purchase = '0'
UNION ALL
SELECT 'order', order_header_key, web_ord_num, webstore_key, order_date
FROM order_header
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21' AND upper(order_source_code) NOT IN ('GR', 'RESHIP', 'CS')
