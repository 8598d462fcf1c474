-- Latest status per tracking number over all events.
SELECT tracking_number, max(event_dttm) AS last_event_dttm,
       max(struct_pack(t := event_dttm, s := status_description)).s AS last_status,
       CAST(max(CASE WHEN upper(status_description) = 'DELIVERED' THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
       CAST(count(*) AS BIGINT) AS events
FROM tracking_event GROUP BY tracking_number
