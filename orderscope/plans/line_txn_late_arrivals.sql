-- Ledger rows arriving more than a day after their transaction date.
WITH r AS (
    SELECT DISTINCT txn_id, txn_date, txn_type, load_dttm,
           CAST(date_diff('day', txn_date, CAST(load_dttm AS DATE)) AS INTEGER) AS lag FROM line_txn
)
SELECT txn_date, txn_type, CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_rows,
       max(lag) FILTER (WHERE lag > 1) AS max_lag_days, CAST(count(*) AS BIGINT) AS total_rows
FROM r GROUP BY txn_date, txn_type HAVING count(*) FILTER (WHERE lag > 1) > 0
