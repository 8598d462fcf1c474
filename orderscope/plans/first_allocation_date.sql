-- Earliest allocation of each line over all history.
SELECT order_sku_key, min(txn_date) AS first_alloc_date, min(txn_dttm) AS first_alloc_dttm
FROM line_txn WHERE txn_type = 'ALLOC' GROUP BY order_sku_key
