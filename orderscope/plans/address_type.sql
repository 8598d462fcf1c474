-- Ship-to address class per (line, fulfilment) linked by the ledger.
WITH pairs AS (
    SELECT DISTINCT order_sku_key, order_fulfill_key FROM line_txn WHERE order_fulfill_key IS NOT NULL
)
SELECT pr.order_sku_key, pr.order_fulfill_key,
       CASE WHEN ol.po_box_cd IN ('GOV', 'POB', 'TER') THEN ol.po_box_cd
            WHEN f.ship_state = 'AK' THEN 'Alaska'
            WHEN f.ship_state = 'HI' THEN 'Hawaii'
            WHEN f.ship_state IS NULL THEN 'N/A'
            ELSE 'Regular' END AS address_type
FROM pairs pr
LEFT JOIN order_line ol ON ol.order_sku_key = pr.order_sku_key
LEFT JOIN fulfillment f ON f.order_fulfill_key = pr.order_fulfill_key
