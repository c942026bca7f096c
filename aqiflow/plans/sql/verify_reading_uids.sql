-- Stored fingerprints recomputed from each row's values.
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE entry_uid IS DISTINCT FROM sha256(concat_ws('_',
           sensor_id || '_' || strftime(timezone('UTC', date_time), '%d%m%Y.%H%M%S'),
           data_co::VARCHAR, data_o3::VARCHAR, data_no2::VARCHAR, data_so2::VARCHAR,
           humidity::VARCHAR, temp::VARCHAR))) AS mismatched,
       count(*) FILTER (WHERE sensor_id IS NULL) AS null_station
FROM readings_history
