-- Every distinct app_main (date, store, order) key, once.
SELECT DISTINCT tran_date, _webstore_key, _order_id FROM site_hit
WHERE _order_id IS NOT NULL AND list_contains(segments, 'app_main')
