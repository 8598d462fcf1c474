-- Lines whose goods arrived by the date the site showed at purchase, per order month and promise marker.
WITH lines AS (
    SELECT o.order_sku_key, o.order_date, max(h.shown_promise_date) AS shown, max(h.sa_shown) AS sa_shown
    FROM order_line o JOIN site_hit h ON h._order_id = o.web_ord_num AND h._sku = o.product_id AND h._webstore_key = o.webstore_key
                                     AND h.tran_date = o.order_date AND h.shown_promise_date IS NOT NULL
    GROUP BY ALL
), arrivals AS (
    SELECT order_sku_key, CASE WHEN bool_or(local_delivery_date IS NULL) THEN NULL ELSE max(local_delivery_date) END AS delivered
    FROM line_txn JOIN parcel USING (order_delivery_key) WHERE txn_type = 'SHIP' AND order_delivery_key <> -1 GROUP BY order_sku_key
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, sa_shown, count(*) AS shipped_lines, count(delivered) AS delivered_lines,
       count(*) FILTER (delivered <= shown) AS kept_lines, count(*) FILTER (delivered <= shown) / nullif(count(delivered), 0) AS kept_share,
       avg(delivered - shown) AS mean_days_after
FROM lines JOIN arrivals USING (order_sku_key) GROUP BY ALL
