-- First- and last-touch channel and campaign per order, fiscal 2023.
SELECT DISTINCT order_header_key, order_date, report_suite, ft_channel_key, lt_channel_key, ft_campaign, lt_campaign
FROM order_marketing
WHERE order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27' AND order_header_key IS NOT NULL AND ft_channel_key IS NOT NULL AND lt_channel_key IS NOT NULL
