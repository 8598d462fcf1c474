-- Weekly capped cancels of vendor-designated lines per reason, fiscal 2023 (weeks start on Sunday).
WITH c AS (
    SELECT DISTINCT * FROM line_txn
    WHERE txn_type = 'CANCEL' AND txn_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
)
SELECT c.txn_date - CAST(dayofweek(c.txn_date) AS INTEGER) AS week_start,
       coalesce(c.reason_code, 'Unk') AS cancel_reason_code,
       CAST(count(DISTINCT c.order_sku_key) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN c.units > ol.orig_tot_units THEN ol.orig_tot_units ELSE c.units END) AS BIGINT) AS cancel_units,
       CAST(sum(CASE WHEN c.amount > ol.orig_tot_extended_amt THEN ol.orig_tot_extended_amt ELSE c.amount END)
            AS DECIMAL(18,2)) AS cancel_amt
FROM c JOIN order_line ol ON ol.order_sku_key = c.order_sku_key
WHERE ol.designated_ff_channel IN ('VDC', 'MULT') AND ol.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
GROUP BY 1, 2
