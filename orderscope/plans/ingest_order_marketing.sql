-- Marketing facts with their order number read from text and missing order keys filled in; unusable rows left out.
WITH input AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END
           AS web_ord_num
    FROM order_marketing
), numbered AS (
    SELECT web_ord_num, order_date, min(order_header_key) AS found FROM order_header GROUP BY ALL HAVING count(*) = 1
)
SELECT i.web_ord_num, coalesce(i.order_header_key, n.found) AS order_header_key,
       CASE WHEN i.order_header_key IS NULL THEN 'found' ELSE 'given' END AS key_source,
       i.* EXCLUDE (transaction_id, order_header_key, web_ord_num)
FROM input i LEFT JOIN numbered n ON n.web_ord_num = i.web_ord_num AND n.order_date = i.order_date
WHERE i.web_ord_num IS NOT NULL AND coalesce(i.order_header_key, n.found) IN (SELECT order_header_key FROM order_header)
