-- Station activity windows, newest first.
SELECT date_trunc('hour', timezone('UTC', date_time)) AS window_start,
       date_trunc('hour', timezone('UTC', date_time)) + INTERVAL 1 HOUR AS window_end,
       sensor_id,
       max(timezone('UTC', date_time)) AS max_date_time,
       date_trunc('hour', max(timezone('UTC', date_time))) AS max_timestamp_trunc
FROM readings_history
GROUP BY 1, 2, 3
ORDER BY window_start DESC
