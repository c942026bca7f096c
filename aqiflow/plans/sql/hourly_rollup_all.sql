-- Hourly maxima and mean temperature and humidity per station.
SELECT sensor_id, date_trunc('hour', timezone('UTC', date_time)) AS hour_start,
       max(data_no2) AS max_no2, max(data_so2) AS max_so2, max(data_co) AS max_co,
       max(data_o3) AS max_o3, avg(temp::DOUBLE) AS temp_avg, avg(humidity::DOUBLE) AS humidity_avg
FROM readings_history
GROUP BY 1, 2
