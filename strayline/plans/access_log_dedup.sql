-- The raw access records, each (topic, partition, offset) once.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS copy_no
    FROM access_log
) WHERE copy_no = 1
