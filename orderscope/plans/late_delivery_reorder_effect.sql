-- Orders followed by another one within 90 days of delivery, per store and delivery outcome.
WITH buys AS (SELECT * FROM order_header WHERE demand_ind = 1 AND web_cust_num <> 0),
served AS (
    SELECT b.order_header_key, b.webstore_key, b.web_cust_num, max(local_delivery_date) AS delivered,
           CASE WHEN bool_or(local_delivery_date > promise_date) THEN 'late' WHEN bool_or(promise_date IS NULL) THEN 'no promise'
                ELSE 'on time' END AS outcome
    FROM buys b JOIN line_txn t ON t.order_header_key = b.order_header_key AND txn_type = 'SHIP' AND order_delivery_key <> -1
         JOIN parcel USING (order_delivery_key) JOIN order_line l ON l.order_sku_key = t.order_sku_key
    GROUP BY ALL HAVING count(*) = count(local_delivery_date) AND max(local_delivery_date) <= DATE '2024-01-27' - 90
), followed AS (
    SELECT s.*, (SELECT min(order_date) FROM buys n WHERE n.web_cust_num = s.web_cust_num AND n.order_date > s.delivered) - delivered AS wait
    FROM served s
)
SELECT webstore_key, outcome, count(*) AS orders, count(*) FILTER (wait <= 90) AS reordered,
       count(*) FILTER (wait <= 90) / count(*) AS reorder_share, avg(wait) FILTER (wait <= 90) AS mean_days
FROM followed GROUP BY webstore_key, outcome
