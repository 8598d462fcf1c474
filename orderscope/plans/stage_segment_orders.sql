-- First run of segment staging into an empty table: app_main keys of 2024-01-23 .. 2024-01-28.
SELECT DISTINCT tran_date, _webstore_key, _order_id FROM site_hit
WHERE tran_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-28'
  AND _order_id IS NOT NULL AND list_contains(segments, 'app_main')
