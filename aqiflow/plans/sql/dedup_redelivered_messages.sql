-- One row per broker position.
SELECT partition_id, sequence_number, timezone('UTC', enqueued_time) AS enqueued_time, device_id,
       content_type, body
FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_id, sequence_number) AS rn
  FROM sensor_messages
) WHERE rn = 1
