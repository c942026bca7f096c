-- Latest reading time per station and its hour.
SELECT sensor_id, max(timezone('UTC', date_time)) AS max_timestamp,
       date_trunc('hour', max(timezone('UTC', date_time))) AS max_timestamp_trunc
FROM readings_history GROUP BY sensor_id
