-- Pairs of products that orders hold together, against chance.
WITH held AS (
    SELECT DISTINCT order_header_key, product_id FROM order_line
    WHERE order_header_key IN (SELECT order_header_key FROM order_header WHERE demand_ind = 1)
), single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM held a JOIN held b ON b.order_header_key = a.order_header_key AND b.product_id > a.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b, orders_both / a.n AS share_a, orders_both / b.n AS share_b,
       orders_both * (SELECT count(DISTINCT order_header_key) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
