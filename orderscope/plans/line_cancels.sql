-- Capped cancels per vendor-designated line, fiscal 2023.
WITH c AS (
    SELECT DISTINCT * FROM line_txn
    WHERE txn_type = 'CANCEL' AND txn_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
), j AS (
    SELECT ol.order_sku_key, coalesce(ol.sku_average_cost, ol.sku_current_cost) AS uc,
           CASE WHEN c.units > ol.orig_tot_units THEN ol.orig_tot_units ELSE c.units END AS u,
           CASE WHEN c.amount > ol.orig_tot_extended_amt THEN ol.orig_tot_extended_amt ELSE c.amount END AS a,
           coalesce(c.reason_code, 'Unk') AS rc, coalesce(c.reason_desc, 'Unk') AS rd
    FROM c JOIN order_line ol ON ol.order_sku_key = c.order_sku_key
    WHERE ol.designated_ff_channel IN ('VDC', 'MULT')
      AND ol.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
)
SELECT order_sku_key, CAST(sum(u) AS BIGINT) AS cancel_units, CAST(sum(a) AS DECIMAL(18,2)) AS cancel_amt,
       CAST(sum(u) * max(uc) AS DECIMAL(18,2)) AS cancel_cost,
       max(rc) AS cancel_reason_code, max(rd) AS cancel_reason_desc
FROM j GROUP BY order_sku_key
