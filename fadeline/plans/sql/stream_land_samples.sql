-- uses: timed_messages
SELECT channel_id, seq_no, measured_at, cycle_index + 1 AS cycle_number,
       voltage_mv / 1000 AS voltage, -load_ma / 1000 AS current, temperature_dc / 10 AS temperature,
       received_at > measured_at + INTERVAL 600 SECOND AS late
FROM timed_messages
