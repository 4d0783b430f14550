unique_messages AS (SELECT DISTINCT ON (msg_id) * FROM live_lines),
windowed AS (
    SELECT *, time_bucket(INTERVAL 1 DAY, event_time) AS window_start,
           time_bucket(INTERVAL 1 DAY, event_time) + INTERVAL 1 DAY AS window_end
    FROM unique_messages WHERE event_time IS NOT NULL
),
labelled AS (
    SELECT *, 'live-' || strftime(timezone('America/Los_Angeles', window_start), '%Y-%m-%d %H:%M:%S.%g')
              || '-' || strftime(timezone('America/Los_Angeles', window_end), '%Y-%m-%d %H:%M:%S.%g') AS window_label
    FROM windowed
)
