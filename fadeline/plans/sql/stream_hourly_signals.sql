-- uses: timed_messages
SELECT channel_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS n_samples,
       min(voltage_mv) / 1000 AS min_voltage, max(voltage_mv) / 1000 AS max_voltage,
       max(abs(load_ma)) / 1000 AS max_abs_current, avg(temperature_dc) / 10 AS mean_temperature
FROM timed_messages
WHERE received_at <= measured_at + INTERVAL 3600 SECOND
GROUP BY ALL
