-- Device and browser profile of each order from same-day hits in the same store, fiscal 2023.
WITH g AS (
    SELECT oh.order_header_key, max(h._report_suite) AS report_suite, max(h.browser_name) AS browser_name,
           max(h.device_name) AS device_name, max(h.device_type) AS device_type, max(h.visit_num) AS visit_num,
           max(h.geo_dma_name) AS geo_dma_name
    FROM order_header oh JOIN site_hit h ON h._order_id = oh.web_ord_num AND h.tran_date = oh.order_date
                         AND h._webstore_key = oh.webstore_key
    WHERE oh.order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
    GROUP BY oh.order_header_key
)
SELECT order_header_key, report_suite, browser_name,
       nullif(trim(regexp_extract(browser_name, '^[A-Za-z. ]+')), '') AS browser_family,
       device_name, device_type, visit_num, geo_dma_name
FROM g
