-- Fingerprints held by several stored rows.
WITH whole AS (
  SELECT entry_uid, date_time, count(*) AS copies
  FROM readings_history
  GROUP BY sensor_id, entry_uid, date_time, data_co, data_o3, data_no2, data_so2, humidity, temp
)
SELECT entry_uid, sum(copies)::BIGINT AS "rows", count(DISTINCT date_time)::BIGINT AS distinct_times,
       (sum(copies) - count(*))::BIGINT AS whole_repeats
FROM whole
GROUP BY entry_uid
HAVING sum(copies) > 1
