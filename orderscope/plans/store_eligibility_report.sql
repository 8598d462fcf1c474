-- In-stock OMS eligibility rows of 2024-01-27 with the product's on-hand total.
WITH r AS (
    SELECT DISTINCT * FROM store_inventory
    WHERE inv_date = DATE '2024-01-27' AND source_system_cd = 'OMS' AND onhand_qty > 0
)
SELECT r.*, CAST(sum(onhand_qty) OVER (PARTITION BY product_id) AS BIGINT) AS product_onhand_total FROM r
