-- The 2024-01-28 catalog as one row per (product, banner).
WITH snap AS (
    SELECT DISTINCT ON (inv_date, product_id) * FROM catalog_snapshot WHERE inv_date = DATE '2024-01-28'
), cbb AS (
    SELECT inv_date, product_id, CAST(6 AS BIGINT) AS banner_key, b6_flag AS banner_flag,
           b6_clearance_type_flag AS clearance_type_flag, b6_current_margin AS current_margin,
           b6_web_eligibility AS web_eligibility, b6_web_price AS web_price, vdc_sku_eligible_flg, product_number, primary_vendor_number,
           primary_vendor_name, division, department, style_desc, color_desc, size_code_desc, primary_upc
    FROM snap
    WHERE b6_flag IS NOT NULL OR b6_clearance_type_flag IS NOT NULL OR b6_current_margin IS NOT NULL
       OR b6_web_eligibility IS NOT NULL OR b6_web_price IS NOT NULL
    UNION ALL
    SELECT inv_date, product_id, CAST(2 AS BIGINT) AS banner_key, b2_flag AS banner_flag,
           b2_clearance_type_flag AS clearance_type_flag, b2_current_margin AS current_margin,
           b2_web_eligibility AS web_eligibility, b2_web_price AS web_price, vdc_sku_eligible_flg, product_number, primary_vendor_number,
           primary_vendor_name, division, department, style_desc, color_desc, size_code_desc, primary_upc
    FROM snap
    WHERE b2_flag IS NOT NULL OR b2_clearance_type_flag IS NOT NULL OR b2_current_margin IS NOT NULL
       OR b2_web_eligibility IS NOT NULL OR b2_web_price IS NOT NULL
    UNION ALL
    SELECT inv_date, product_id, CAST(4 AS BIGINT) AS banner_key, b4_flag AS banner_flag,
           b4_clearance_type_flag AS clearance_type_flag, b4_current_margin AS current_margin,
           CAST(NULL AS VARCHAR) AS web_eligibility, CAST(NULL AS DECIMAL(18,2)) AS web_price, vdc_sku_eligible_flg, product_number, primary_vendor_number,
           primary_vendor_name, division, department, style_desc, color_desc, size_code_desc, primary_upc
    FROM snap
    WHERE b4_flag IS NOT NULL OR b4_clearance_type_flag IS NOT NULL OR b4_current_margin IS NOT NULL
       OR CAST(NULL AS VARCHAR) IS NOT NULL OR CAST(NULL AS DECIMAL(18,2)) IS NOT NULL
    UNION ALL
    SELECT inv_date, product_id, CAST(7 AS BIGINT) AS banner_key, b7_flag AS banner_flag,
           b7_clearance_type_flag AS clearance_type_flag, b7_current_margin AS current_margin,
           b7_web_eligibility AS web_eligibility, b7_web_price AS web_price, vdc_sku_eligible_flg, product_number, primary_vendor_number,
           primary_vendor_name, division, department, style_desc, color_desc, size_code_desc, primary_upc
    FROM snap
    WHERE b7_flag IS NOT NULL OR b7_clearance_type_flag IS NOT NULL OR b7_current_margin IS NOT NULL
       OR b7_web_eligibility IS NOT NULL OR b7_web_price IS NOT NULL
)
SELECT inv_date, product_id, banner_key, banner_flag, clearance_type_flag, current_margin, web_eligibility, web_price FROM cbb
