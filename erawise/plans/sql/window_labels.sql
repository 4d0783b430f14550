-- One-day UTC event-time window of every message, labelled in Pacific time.
WITH {live_windows}
SELECT msg_id, window_start, window_end, window_label FROM labelled
