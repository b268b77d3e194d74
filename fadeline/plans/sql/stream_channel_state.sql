SELECT channel_id, max(seq_no) AS seq_no, arg_max_null(measured_at, seq_no) AS measured_at,
       arg_max_null(step_mode, seq_no) AS step_mode,
       arg_max_null(cycle_index, seq_no) + 1 AS cycle_number,
       arg_max(voltage_mv, seq_no) / 1000 AS voltage,
       arg_max(temperature_dc, seq_no) / 10 AS temperature
FROM live_feed
GROUP BY channel_id
