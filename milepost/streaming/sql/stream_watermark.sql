SELECT id, start_time, received_at FROM accident_feed
