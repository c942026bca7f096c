-- Distinct stored readings, one spelling per station, without the rows of unparseable messages.
SELECT DISTINCT lower(trim(sensor_id, ' ')) AS sensor_id, entry_uid, timezone('UTC', date_time) AS date_time,
       data_co, data_o3, data_no2, data_so2, humidity, temp
FROM readings_history
WHERE NOT (sensor_id IS NULL AND data_co = 0 AND data_o3 = 0 AND data_no2 = 0 AND data_so2 = 0
           AND humidity = 0 AND temp = 0)
