-- Distinct messages per relay source and day, and those over an hour late.
WITH unique_messages AS (SELECT DISTINCT ON (msg_id) * FROM live_lines)
SELECT source, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (ingest_time > event_time + INTERVAL 1 HOUR) AS late
FROM unique_messages GROUP BY ALL
