SELECT * EXCLUDE (n_readings) FROM $stream_road_stats
