-- Open vendor allocations per (line, fulfilment), fiscal 2023; prorating in integer cents.
WITH a AS (
    SELECT DISTINCT t.* FROM line_txn t JOIN fulfillment f ON f.order_fulfill_key = t.order_fulfill_key
    WHERE t.txn_type = 'ALLOC' AND f.fulfill_channel = 'VDC' AND f.distribution_fulfill_status_cd IN ('A', 'M')
), r AS (
    SELECT a.order_sku_key, a.order_fulfill_key, ol.orig_tot_units AS o, ol.orig_tot_extended_amt AS amt,
           coalesce(ol.sku_average_cost, ol.sku_current_cost) AS uc,
           a.units - coalesce(a.decline_units, 0) AS net
    FROM a JOIN order_line ol ON ol.order_sku_key = a.order_sku_key
    WHERE ol.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
      AND (ol.order_sku_status_desc IS NULL OR ol.order_sku_status_desc NOT IN
           ('Shipped', 'Delivered', 'Cancelled', 'Returned', 'Closed', 'Declined'))
), rc AS (
    SELECT r.*, CAST(amt * 100 AS BIGINT) * net AS cn FROM r
), oa AS (
    SELECT order_sku_key, order_fulfill_key,
           CAST(sum(net) AS BIGINT) AS open_units,
           CAST(sum(CASE WHEN net = 0 OR o = 0 THEN NULL
                         WHEN net = o THEN amt
                         ELSE CAST(sign(cn) * sign(o) * ((2 * abs(cn) + abs(o)) // (2 * abs(o))) AS DECIMAL(18,0)) / 100
                    END) AS DECIMAL(18,2)) AS open_amt,
           CAST(sum(CAST(net * uc AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS open_cost
    FROM rc GROUP BY order_sku_key, order_fulfill_key
)
SELECT * FROM oa
