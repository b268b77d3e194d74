-- uses: timed_messages
WITH charges AS (
    SELECT *, abs(load_ma) * date_diff('microsecond', lag(measured_at) OVER cycle, measured_at)
              / 1e6 / 3600000 AS ah
    FROM timed_messages
    WHERE cycle_index IS NOT NULL
    WINDOW cycle AS (PARTITION BY channel_id, cycle_index ORDER BY seq_no)
)
SELECT channel_id, cycle_index + 1 AS cycle_number, count(*) AS n_samples,
       coalesce(sum(ah) FILTER (load_ma < -10), 0) AS charge_ah,
       coalesce(sum(ah) FILTER (load_ma > 10), 0) AS discharge_ah
FROM charges
GROUP BY ALL
