-- Demand per store and day with fiscal quarter-to-date and year-to-date totals.
WITH demand AS (SELECT * FROM order_header WHERE demand_ind = 1),
years AS (  -- each fiscal year starts on the Sunday within 29 January to 4 February
    SELECT CAST(d AS DATE) AS year_start, lead(CAST(d AS DATE)) OVER (ORDER BY d) AS next_start
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) s(d)
    WHERE dayofweek(d) = 0 AND strftime(d, '%m%d') BETWEEN '0129' AND '0204'
), days AS (
    SELECT webstore_key, CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM demand), INTERVAL 1 DAY)) AS DATE)
               AS calendar_date
    FROM demand GROUP BY webstore_key
), daily AS (
    SELECT d.webstore_key, d.calendar_date, year_start, (d.calendar_date - year_start) // 7 + 1 AS week,
           count(o.order_header_key) AS day_orders, coalesce(sum(order_dmd_amt), 0) AS day_amt
    FROM days d JOIN years ON d.calendar_date >= year_start AND d.calendar_date < next_start
    LEFT JOIN demand o ON o.webstore_key = d.webstore_key AND o.order_date = d.calendar_date
    GROUP BY ALL
), quarters AS (
    SELECT *, CASE WHEN week <= 13 THEN '1QTR' WHEN week <= 26 THEN '2QTR' WHEN week <= 39 THEN '3QTR' ELSE '4QTR' END AS quarter
    FROM daily
)
SELECT a.webstore_key, a.calendar_date, year(a.year_start) AS fiscal_year, a.quarter AS fiscal_quarter, a.week AS fiscal_week,
       a.day_orders, a.day_amt, sum(b.day_orders) FILTER (b.quarter = a.quarter) AS qtd_orders,
       sum(b.day_amt) FILTER (b.quarter = a.quarter) AS qtd_amt, sum(b.day_orders) AS ytd_orders, sum(b.day_amt) AS ytd_amt
FROM quarters a JOIN quarters b ON b.webstore_key = a.webstore_key AND b.year_start = a.year_start
                               AND b.calendar_date <= a.calendar_date
GROUP BY ALL
