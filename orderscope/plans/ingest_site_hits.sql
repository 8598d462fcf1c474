-- Valid hits, one per hit id, with their segment count.
SELECT DISTINCT hit_id, tran_date, _report_suite, _visit_id, _order_id, _webstore_key,
       CAST(len(segments) AS INTEGER) AS segment_count
FROM site_hit WHERE NOT (_order_id IS NOT NULL AND _webstore_key IS NULL)
