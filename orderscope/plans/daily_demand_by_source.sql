-- Daily demand per store and cleaned order source.
SELECT order_date, webstore_key,
       CASE WHEN order_source_code IS NULL OR trim(order_source_code) = '' THEN 'UNKNOWN'
            ELSE upper(trim(order_source_code)) END AS source,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_dmd_units) AS BIGINT) AS units,
       CAST(sum(order_dmd_amt) AS DECIMAL(18,2)) AS demand_amt
FROM order_header WHERE demand_ind = 1
GROUP BY 1, 2, 3
