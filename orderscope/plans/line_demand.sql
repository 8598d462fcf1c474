-- Ordered units, amount and cost per line, fiscal 2023.
SELECT order_sku_key, orig_tot_units AS demand_units, orig_tot_extended_amt AS demand_amt,
       coalesce(sku_average_cost, sku_current_cost) AS unit_cost,
       CAST(orig_tot_units * coalesce(sku_average_cost, sku_current_cost) AS DECIMAL(18,2)) AS demand_cost
FROM order_line WHERE order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
