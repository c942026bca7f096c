-- Station-hours of the 10-hour lookback before the latest reading, scored on the default scales.
WITH report_time AS (
  SELECT max(timezone('UTC', date_time)) AS t, date_trunc('hour', max(timezone('UTC', date_time))) AS h0
  FROM readings_history
), r AS (
  SELECT sensor_id, timezone('UTC', date_time) AS date_time, data_co, data_o3, data_no2, data_so2, humidity, temp
  FROM readings_history, report_time
  WHERE timezone('UTC', date_time) > report_time.h0 - INTERVAL 10 HOUR AND timezone('UTC', date_time) <= report_time.t
), h AS (
  SELECT sensor_id, date_trunc('hour', date_time) AS measure_window_end,
         max(data_no2) AS max_no2, max(data_so2) AS max_so2, max(data_co) AS max_co, max(data_o3) AS max_o3,
         avg(temp::DOUBLE) AS temp_avg, avg(humidity::DOUBLE) AS humidity_avg
  FROM r GROUP BY 1, 2
), p AS (
  SELECT *, max(max_co) OVER (PARTITION BY sensor_id) AS max_co_8hrs,
            max(max_o3) OVER (PARTITION BY sensor_id) AS max_o3_8hrs
  FROM h
), x AS (
  SELECT *, max_no2::DOUBLE AS no2, max_so2::DOUBLE AS so2, max_co_8hrs::DOUBLE AS co, max_o3_8hrs::DOUBLE AS o3 FROM p
)
SELECT sensor_id, measure_window_end,
       measure_window_end - INTERVAL 1 HOUR AS measure_window_start_1hr,
       measure_window_end - INTERVAL 8 HOUR AS measure_window_start_8hr,
       max_no2, max_so2, max_co, max_o3, temp_avg, humidity_avg, max_co_8hrs, max_o3_8hrs,
       trunc(CASE WHEN isnan(no2) THEN 0
            WHEN no2 <= 53 THEN (50.0::DOUBLE / 53.0::DOUBLE) * (no2 - 0.0) + 0.0
            WHEN no2 <= 100 THEN (49.0::DOUBLE / 46.0::DOUBLE) * (no2 - 54.0) + 51.0
            WHEN no2 <= 360 THEN (49.0::DOUBLE / 259.0::DOUBLE) * (no2 - 101.0) + 101.0
            WHEN no2 <= 649 THEN (49.0::DOUBLE / 288.0::DOUBLE) * (no2 - 361.0) + 151.0
            WHEN no2 <= 1249 THEN (99.0::DOUBLE / 599.0::DOUBLE) * (no2 - 650.0) + 201.0
            WHEN no2 <= 1649 THEN (99.0::DOUBLE / 399.0::DOUBLE) * (no2 - 1250.0) + 301.0
            ELSE 1650 END)::FLOAT AS no2_aqi,
       trunc(CASE WHEN isnan(so2) THEN 0
            WHEN so2 <= 35 THEN (50.0::DOUBLE / 35.0::DOUBLE) * (so2 - 0.0) + 0.0
            WHEN so2 <= 75 THEN (49.0::DOUBLE / 39.0::DOUBLE) * (so2 - 36.0) + 51.0
            WHEN so2 <= 185 THEN (49.0::DOUBLE / 109.0::DOUBLE) * (so2 - 76.0) + 101.0
            WHEN so2 <= 304 THEN (49.0::DOUBLE / 118.0::DOUBLE) * (so2 - 186.0) + 151.0
            WHEN so2 <= 604 THEN (99.0::DOUBLE / 299.0::DOUBLE) * (so2 - 305.0) + 201.0
            WHEN so2 <= 804 THEN (99.0::DOUBLE / 199.0::DOUBLE) * (so2 - 605.0) + 301.0
            ELSE 810 END)::FLOAT AS so2_aqi,
       trunc(CASE WHEN isnan(co) THEN 0
            WHEN co <= 4.4::DOUBLE THEN (50.0::DOUBLE / (4.4::DOUBLE - 0.0::DOUBLE)) * (co - 0.0::DOUBLE) + 0.0
            WHEN co <= 9.4::DOUBLE THEN (49.0::DOUBLE / (9.4::DOUBLE - 4.5::DOUBLE)) * (co - 4.5::DOUBLE) + 51.0
            WHEN co <= 12.4::DOUBLE THEN (49.0::DOUBLE / (12.4::DOUBLE - 9.5::DOUBLE)) * (co - 9.5::DOUBLE) + 101.0
            WHEN co <= 15.4::DOUBLE THEN (49.0::DOUBLE / (15.4::DOUBLE - 12.5::DOUBLE)) * (co - 12.5::DOUBLE) + 151.0
            WHEN co <= 30.4::DOUBLE THEN (99.0::DOUBLE / (30.4::DOUBLE - 15.5::DOUBLE)) * (co - 15.5::DOUBLE) + 301.0
            WHEN co > 40.4::DOUBLE THEN (99.0::DOUBLE / (40.4::DOUBLE - 30.5::DOUBLE)) * (co - 30.5::DOUBLE) + 201.0
            ELSE 0 END)::FLOAT AS co_aqi,
       trunc(CASE WHEN isnan(o3) THEN 0
            WHEN o3 <= 0.054::DOUBLE THEN (50.0::DOUBLE / (0.054::DOUBLE - 0.0::DOUBLE)) * (o3 - 0.0::DOUBLE) + 0.0
            WHEN o3 <= 0.070::DOUBLE THEN (49.0::DOUBLE / (0.070::DOUBLE - 0.055::DOUBLE)) * (o3 - 0.055::DOUBLE) + 51.0
            WHEN o3 <= 0.085::DOUBLE THEN (49.0::DOUBLE / (0.085::DOUBLE - 0.071::DOUBLE)) * (o3 - 0.071::DOUBLE) + 101.0
            WHEN o3 <= 0.105::DOUBLE THEN (49.0::DOUBLE / (0.105::DOUBLE - 0.086::DOUBLE)) * (o3 - 0.086::DOUBLE) + 151.0
            ELSE (99.0::DOUBLE / (0.2::DOUBLE - 0.106::DOUBLE)) * (o3 - 0.106::DOUBLE) + 201.0 END)::FLOAT AS o3_aqi
FROM x
