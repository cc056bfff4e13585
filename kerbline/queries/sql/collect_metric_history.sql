SELECT * FROM $metric_history
