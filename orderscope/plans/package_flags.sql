-- Parcel flags set when any shipped line carries them.
WITH pl AS (
    SELECT DISTINCT order_delivery_key, order_sku_key FROM line_txn
    WHERE txn_type = 'SHIP' AND order_delivery_key <> -1
)
SELECT pl.order_delivery_key,
       CAST(max(CASE WHEN ol.web_special_order_flg = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS special_order,
       CAST(max(CASE WHEN ol.hot_market_flg = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS hot_market,
       CAST(max(CASE WHEN ol.presale_flg = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS presale,
       CAST(max(CASE WHEN ol.clearance_type_key IN (3, 4) THEN 1 ELSE 0 END) AS BIGINT) AS clearance
FROM pl LEFT JOIN order_line ol ON ol.order_sku_key = pl.order_sku_key
GROUP BY pl.order_delivery_key
