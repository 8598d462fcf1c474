-- Orders from visits with a staff marker in the window.
WITH v AS (
    SELECT DISTINCT _visit_id FROM site_hit
    WHERE tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21'
      AND (lower(internal_flag) = 'true' OR contains(lower(page_url), 'ops.internal.example'))
)
SELECT DISTINCT _order_id, CAST(1 AS BIGINT) AS employee_flg
FROM site_hit
WHERE tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21' AND _order_id IS NOT NULL AND _visit_id IN (SELECT _visit_id FROM v)
