-- Monthly demand per first-touch channel, each order once per channel.
WITH t AS (
    SELECT DISTINCT order_header_key, ft_channel_key FROM order_marketing
    WHERE order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27' AND order_header_key IS NOT NULL AND ft_channel_key IS NOT NULL AND lt_channel_key IS NOT NULL
)
SELECT date_trunc('month', oh.order_date)::DATE AS month, t.ft_channel_key,
       CAST(count(DISTINCT oh.order_header_key) AS BIGINT) AS orders,
       CAST(sum(oh.order_dmd_amt) AS DECIMAL(18,2)) AS demand_amt
FROM t JOIN order_header oh ON oh.order_header_key = t.order_header_key
WHERE oh.demand_ind = 1
GROUP BY 1, 2
