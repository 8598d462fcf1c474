-- Order lines against the site price of the latest catalog on or before the order day.
WITH catalog AS (SELECT DISTINCT * FROM catalog_snapshot),
priced AS (
    SELECT o.*, c.inv_date, CASE o.webstore_key WHEN 6 THEN b6_web_price WHEN 2 THEN b2_web_price WHEN 7 THEN b7_web_price END AS price,
           CASE o.webstore_key WHEN 6 THEN b6_current_margin WHEN 2 THEN b2_current_margin WHEN 4 THEN b4_current_margin
                               WHEN 7 THEN b7_current_margin END AS margin
    FROM order_line o ASOF LEFT JOIN catalog c ON o.product_id = c.product_id AND o.order_date >= c.inv_date
), compared AS (SELECT *, orig_tot_extended_amt - price * orig_tot_units AS difference FROM priced)
SELECT order_sku_key, order_date, webstore_key, product_id, inv_date AS price_date, order_date - inv_date AS price_age_days,
       price AS site_price, margin AS listed_margin, CAST(difference AS DECIMAL(18, 2)) AS difference_amt,
       CASE WHEN difference > 0 THEN 'above' WHEN difference < 0 THEN 'below' WHEN difference = 0 THEN 'equal' ELSE 'no price' END
           AS price_check,
       CASE WHEN margin < 0 THEN 1 WHEN margin >= 0 THEN 0 END AS known_loss
FROM compared
