-- Daily ledger totals after a first run up to 15 January 2024 and a second one over everything.
WITH once AS (SELECT DISTINCT txn_id, txn_date, webstore_key, txn_type, units, amount, load_dttm FROM line_txn),
late AS (SELECT DISTINCT txn_date FROM line_txn WHERE load_dttm >= TIMESTAMP '2024-01-15')
SELECT txn_date, webstore_key, txn_type, count(*) AS transactions, sum(units) AS units, sum(amount) AS amount,
       max(load_dttm) AS last_load_dttm, CASE WHEN txn_date IN (SELECT txn_date FROM late) THEN 2 ELSE 1 END AS refreshed_run
FROM once GROUP BY txn_date, webstore_key, txn_type
