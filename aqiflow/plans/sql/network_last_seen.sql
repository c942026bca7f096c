-- Latest reading time over the whole network and its hour.
SELECT max(timezone('UTC', date_time)) AS max_timestamp,
       date_trunc('hour', max(timezone('UTC', date_time))) AS max_timestamp_trunc
FROM readings_history
