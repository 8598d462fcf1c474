-- Customers, orders and spend per first-order month and months since then.
WITH buys AS (
    SELECT web_cust_num, order_date, coalesce(order_dmd_amt, 0) AS amt FROM order_header
    WHERE demand_ind = 1 AND web_cust_num <> 0
), firsts AS (SELECT web_cust_num, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM buys GROUP BY web_cust_num),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_date) AS month_offset, cohort_customers,
       count(DISTINCT web_cust_num) AS active_customers, count(*) AS orders, sum(amt) AS demand_amt,
       count(DISTINCT web_cust_num) / cohort_customers AS retention
FROM buys JOIN firsts USING (web_cust_num) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_customers
