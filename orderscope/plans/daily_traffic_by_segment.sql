-- Daily web and app traffic.
SELECT tran_date, traffic, CAST(count(DISTINCT hit_id) AS BIGINT) AS hits,
       CAST(count(DISTINCT _visit_id) AS BIGINT) AS visits, CAST(count(DISTINCT _order_id) AS BIGINT) AS orders
FROM (SELECT hit_id, tran_date, _visit_id, _order_id,
             CASE WHEN _report_suite = 'shopweb' THEN 'web'
                  WHEN _report_suite IN ('shopapp', 'shopapp2') THEN 'app' END AS traffic
      FROM site_hit) h
WHERE traffic IS NOT NULL
GROUP BY tran_date, traffic
