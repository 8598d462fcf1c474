-- Open vendor-direct demand per store and age bucket at run date 2024-01-28.
SELECT ol.webstore_key,
       CASE WHEN date_diff('day', ol.order_date, DATE '2024-01-28') BETWEEN 0 AND 2 THEN '0-2'
            WHEN date_diff('day', ol.order_date, DATE '2024-01-28') BETWEEN 3 AND 5 THEN '3-5'
            WHEN date_diff('day', ol.order_date, DATE '2024-01-28') BETWEEN 6 AND 10 THEN '6-10'
            WHEN date_diff('day', ol.order_date, DATE '2024-01-28') >= 11 THEN '11+' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(oo.open_units) AS BIGINT) AS open_units,
       CAST(sum(oo.open_amt) AS DECIMAL(18,2)) AS open_amt
FROM (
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
), b AS (
    SELECT ol.order_sku_key, ol.orig_tot_units AS open_units, ol.orig_tot_extended_amt AS open_amt,
           CAST(ol.orig_tot_units * coalesce(ol.sku_average_cost, ol.sku_current_cost) AS DECIMAL(18,2)) AS open_cost
    FROM order_line ol
    WHERE ol.designated_ff_channel = 'VDC' AND ol.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
      AND ol.order_sku_status_desc IN ('Released', 'Scheduled', 'Backordered', 'Created', 'Sent To Vendor',
                                       'Partially Shipped')
      AND ol.order_sku_key NOT IN (SELECT order_sku_key FROM oa)
), u AS (
    SELECT order_sku_key, open_units, open_amt, open_cost FROM oa
    UNION ALL SELECT * FROM b
)
SELECT u.order_sku_key, CAST(sum(u.open_units) AS BIGINT) AS open_units,
       CAST(sum(u.open_amt) AS DECIMAL(18,2)) AS open_amt, CAST(sum(u.open_cost) AS DECIMAL(18,2)) AS open_cost
FROM u JOIN order_line ol ON ol.order_sku_key = u.order_sku_key
       JOIN order_header oh ON oh.order_header_key = ol.order_header_key
WHERE oh.order_source_code IS NOT NULL AND oh.order_source_code <> 'RESHIP'
GROUP BY u.order_sku_key
) oo JOIN order_line ol ON ol.order_sku_key = oo.order_sku_key
GROUP BY 1, 2
