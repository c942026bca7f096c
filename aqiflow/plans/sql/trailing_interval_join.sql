-- Each station's last-seen hour paired with its readings in [hour - 8h, hour].
WITH r AS (
  SELECT sensor_id, entry_uid, timezone('UTC', date_time) AS date_time, data_co, data_o3,
         data_no2, data_so2, humidity, temp
  FROM readings_history
), last AS (
  SELECT sensor_id, max(date_time) AS max_timestamp, date_trunc('hour', max(date_time)) AS max_timestamp_trunc
  FROM r GROUP BY sensor_id
)
SELECT last.sensor_id, last.max_timestamp, last.max_timestamp_trunc, r.entry_uid, r.date_time,
       r.data_co, r.data_o3, r.data_no2, r.data_so2, r.humidity, r.temp
FROM last LEFT JOIN r
  ON r.sensor_id = last.sensor_id
 AND r.date_time BETWEEN last.max_timestamp_trunc - INTERVAL 8 HOUR AND last.max_timestamp_trunc
