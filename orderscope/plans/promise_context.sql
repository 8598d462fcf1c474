-- Promise shown per (date, order, SKU, store) over fiscal 2023.
SELECT tran_date, _order_id, _sku, _webstore_key, max(sa_shown) AS sa_shown,
       max(calendar_offset) AS calendar_offset
FROM site_hit
WHERE tran_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
  AND _order_id IS NOT NULL AND _sku IS NOT NULL AND shown_promise_date IS NOT NULL
GROUP BY tran_date, _order_id, _sku, _webstore_key
