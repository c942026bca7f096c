-- Stored readings in mass-concentration units at 25 C and 1 atm.
SELECT sensor_id, entry_uid, timezone('UTC', date_time) AS date_time,
       data_co::DOUBLE * 28.01::DOUBLE / 24.45::DOUBLE AS co_mg_m3,
       data_o3::DOUBLE * 1000.0::DOUBLE * 48.00::DOUBLE / 24.45::DOUBLE AS o3_ug_m3,
       data_no2::DOUBLE * 46.01::DOUBLE / 24.45::DOUBLE AS no2_ug_m3,
       data_so2::DOUBLE * 64.07::DOUBLE / 24.45::DOUBLE AS so2_ug_m3
FROM readings_history
