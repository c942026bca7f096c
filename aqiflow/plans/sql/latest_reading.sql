-- Newest stored reading per station (null is a station); ties on time go to the smallest fingerprint.
SELECT sensor_id, entry_uid, date_time, data_co, data_o3, data_no2, data_so2, humidity, temp
FROM (
  SELECT sensor_id, entry_uid, timezone('UTC', date_time) AS date_time, data_co, data_o3, data_no2,
         data_so2, humidity, temp,
         row_number() OVER (PARTITION BY sensor_id ORDER BY date_time DESC, entry_uid ASC,
                            data_co, data_o3, data_no2, data_so2, humidity, temp) AS rn
  FROM readings_history
) WHERE rn = 1
