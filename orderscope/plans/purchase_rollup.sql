-- Purchase attributes and money per order and visit.
SELECT tran_date, _webstore_key, _order_id, _visit_id,
       max(_report_suite) AS _report_suite, max(cart_id) AS cart_id, max(payment_methods) AS payment_methods,
       max(checkout_type) AS checkout_type, max(fulfillment_methods) AS fulfillment_methods,
       max(internal_flag) AS internal_flag, max(browser_name) AS browser_name, max(device_type) AS device_type,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(order_level_discount) AS DECIMAL(18,2)) AS order_level_discount,
       CAST(sum(item_level_discount) AS DECIMAL(18,2)) AS item_level_discount,
       CAST(sum(shipping_revenue) AS DECIMAL(18,2)) AS shipping_revenue,
       CAST(sum(shipping_discount) AS DECIMAL(18,2)) AS shipping_discount,
       CAST(sum(tax_amount) AS DECIMAL(18,2)) AS tax_amount,
       CAST(sum(warranty_revenue) AS DECIMAL(18,2)) AS warranty_revenue
FROM (SELECT DISTINCT hit_id, tran_date, _webstore_key, _order_id, _visit_id, _report_suite, cart_id,
             payment_methods, checkout_type, fulfillment_methods, internal_flag, browser_name, device_type,
             units, revenue, order_level_discount, item_level_discount, shipping_revenue, shipping_discount,
             tax_amount, warranty_revenue
      FROM site_hit
      WHERE tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-21' AND post_purchaseid IS NOT NULL AND duplicate_purchase = '0') p
GROUP BY tran_date, _webstore_key, _order_id, _visit_id
