-- Unbroken runs of catalog days on which a product sold at a loss, per banner.
WITH days AS (
    SELECT inv_date, row_number() OVER (ORDER BY inv_date) AS n FROM (SELECT DISTINCT inv_date FROM catalog_snapshot)
), margins AS (
    SELECT 6 AS webstore_key, inv_date, product_id, b6_current_margin AS margin FROM catalog_snapshot
    UNION SELECT 2, inv_date, product_id, b2_current_margin FROM catalog_snapshot
    UNION SELECT 4, inv_date, product_id, b4_current_margin FROM catalog_snapshot
    UNION SELECT 7, inv_date, product_id, b7_current_margin FROM catalog_snapshot
), losses AS (
    SELECT m.*, n, lag(n) OVER (PARTITION BY webstore_key, product_id ORDER BY n) AS before
    FROM margins m JOIN days USING (inv_date) WHERE margin < 0
), spells AS (
    SELECT *, count(CASE WHEN before = n - 1 THEN NULL ELSE 1 END)
              OVER (PARTITION BY webstore_key, product_id ORDER BY n) AS spell FROM losses
)
SELECT webstore_key, product_id, min(inv_date) AS loss_start, max(inv_date) AS loss_end, count(*) AS loss_days,
       min(margin) AS worst_margin, CASE WHEN max(n) = (SELECT max(n) FROM days) THEN 1 ELSE 0 END AS still_open
FROM spells GROUP BY webstore_key, product_id, spell
