-- 1-or-NULL segment flags per (date, store, order).
WITH moved AS (
    SELECT DISTINCT tran_date, _visit_id FROM site_hit WHERE list_contains(segments, 'moved_visit')
), h AS (
    SELECT h.*, (h._report_suite = 'shopapp'
                 AND EXISTS (SELECT 1 FROM moved m WHERE m.tran_date = h.tran_date AND m._visit_id = h._visit_id))
               AS excluded
    FROM site_hit h WHERE h.tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21' AND h._order_id IS NOT NULL
)
SELECT tran_date, _webstore_key, _order_id,
       CAST(max(CASE WHEN list_contains(segments, 'ecomm') THEN 1 END) AS BIGINT) AS flag_ecomm,
       CAST(max(CASE WHEN list_contains(segments, 'web_only') THEN 1 END) AS BIGINT) AS flag_web_only,
       CAST(max(CASE WHEN list_contains(segments, 'computer_tablet') THEN 1 END) AS BIGINT) AS flag_computer_tablet,
       CAST(max(CASE WHEN list_contains(segments, 'mobile') THEN 1 END) AS BIGINT) AS flag_mobile,
       CAST(max(CASE WHEN list_contains(segments, 'aos') THEN 1 END) AS BIGINT) AS flag_aos,
       CAST(max(CASE WHEN list_contains(segments, 'app_main') AND NOT excluded THEN 1 END) AS BIGINT) AS flag_app_main,
       CAST(max(CASE WHEN list_contains(segments, 'app_second') AND NOT excluded THEN 1 END) AS BIGINT) AS flag_app_second
FROM h GROUP BY tran_date, _webstore_key, _order_id
