-- Order-bearing hits without the primary-app hits of moved visits.
WITH moved AS (
    SELECT DISTINCT tran_date, _visit_id FROM site_hit WHERE list_contains(segments, 'moved_visit')
)
SELECT DISTINCT h.hit_id, h.tran_date, h._visit_id, h._report_suite, h._order_id
FROM site_hit h
WHERE h.tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21' AND h._order_id IS NOT NULL
  AND NOT (h._report_suite = 'shopapp'
           AND EXISTS (SELECT 1 FROM moved m WHERE m.tran_date = h.tran_date AND m._visit_id = h._visit_id))
