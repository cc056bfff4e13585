-- The landed rows that arrived within a minute.
SELECT * FROM main.readings WHERE epoch_us(received_at) - time_us <= 60000000
