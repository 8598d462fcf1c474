-- Demand against tracked revenue per day and store, fiscal 2023, from each order and each group of hits by itself.
WITH hits AS (
    SELECT _webstore_key AS store, _order_id AS id, tran_date AS day, sum(revenue) AS revenue
    FROM (SELECT DISTINCT hit_id, _webstore_key, _order_id, tran_date, revenue FROM site_hit
          WHERE post_purchaseid IS NOT NULL AND duplicate_purchase = '0' AND _order_id IS NOT NULL
            AND tran_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27')
    GROUP BY ALL
), orders AS (
    SELECT order_header_key, webstore_key AS store, web_ord_num AS id, order_date AS day, test_order_flg, coalesce(order_dmd_amt, 0) AS demand
    FROM order_header
    WHERE order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27' AND upper(order_source_code) NOT IN ('GR', 'RESHIP', 'CS')
), known AS (
    SELECT o.day, o.store, demand, count(h.id) > 0 AS matched, coalesce(sum(h.revenue), 0) AS tracked
    FROM orders o LEFT JOIN hits h ON h.store = o.store AND h.id = o.id AND abs(h.day - o.day) <= 1
    WHERE test_order_flg IS DISTINCT FROM 'Y' GROUP BY o.order_header_key, o.day, o.store, demand
), unknown AS (
    SELECT day, store, id, sum(revenue) AS revenue FROM hits h
    WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.store = h.store AND o.id = h.id AND abs(h.day - o.day) <= 1)
    GROUP BY ALL
), both_sides AS (
    SELECT day, store, matched::INT AS m, (NOT matched)::INT AS c, 0 AS u, demand, tracked FROM known
    UNION ALL SELECT day, store, 0, 0, 1, 0, coalesce(revenue, 0) FROM unknown
)
SELECT day AS tran_date, store AS webstore_key, sum(m) AS matched_orders, sum(m * demand) AS demand_amt, sum(m * tracked) AS tracked_amt,
       sum(m * (demand <> tracked)::INT) AS differing_orders, sum(c) AS untracked_orders, sum(c * demand) AS untracked_amt,
       sum(u) AS unknown_orders, sum(u * tracked) AS unknown_amt
FROM both_sides GROUP BY day, store
