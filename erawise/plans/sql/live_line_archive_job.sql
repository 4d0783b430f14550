-- Every message with an event time, in its window, value unchanged.
WITH {live_windows}
SELECT msg_id, window_start, window_end, window_label, value FROM labelled
