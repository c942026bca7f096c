-- Silences of more than 50 minutes per station; an outage that has not ended runs to the latest reading of all.
WITH r AS (
  SELECT lower(trim(sensor_id, ' ')) AS sensor_id, timezone('UTC', date_time) AS silent_from
  FROM readings_history
), g AS (
  SELECT *, lead(silent_from) OVER (PARTITION BY sensor_id ORDER BY silent_from) AS back_at
  FROM r WHERE sensor_id IS NOT NULL
), s AS (
  SELECT *, epoch_us(coalesce(back_at, (SELECT max(silent_from) FROM r))) - epoch_us(silent_from) AS us FROM g
)
SELECT sensor_id, silent_from, back_at, us / 3600000000.0::DOUBLE AS hours_silent FROM s WHERE us > 3000000000
