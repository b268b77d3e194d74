-- The distinct live messages that have a time of measurement.
SELECT DISTINCT * FROM live_feed WHERE measured_at IS NOT NULL
