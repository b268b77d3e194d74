WITH messages AS (
    SELECT DISTINCT *,
           CASE upper(trim(step_mode, ' ')) WHEN 'CC_CHG' THEN 1 WHEN 'CV_CHG' THEN 1
                                            WHEN 'CC_DCHG' THEN 3 END AS active
    FROM live_feed
), staged AS (
    SELECT *, coalesce(active, last_value(active IGNORE NULLS) OVER channel + 1, 2) AS charge_stage
    FROM messages
    WINDOW channel AS (PARTITION BY channel_id ORDER BY seq_no)
), samples AS (
    SELECT channel_id, seq_no AS sample_idx, cycle_index + 1 AS cycle_number,
           date_diff('microsecond', first_value(measured_at) OVER cycle, measured_at) / 1e6 AS time,
           voltage_mv / 1000 AS voltage, -load_ma / 1000 AS current, charge_stage,
           temperature_dc / 10 AS temperature
    FROM staged
    WHERE cycle_index IS NOT NULL AND measured_at IS NOT NULL
    WINDOW cycle AS (PARTITION BY channel_id, cycle_index ORDER BY seq_no)
), steps AS (
    SELECT *,
           time - lag(time) OVER (PARTITION BY channel_id, cycle_number
                                  ORDER BY sample_idx) AS step_s,
           time - lag(time) OVER (PARTITION BY channel_id, cycle_number, charge_stage
                                  ORDER BY sample_idx) AS stage_step_s
    FROM samples
)
SELECT channel_id, sample_idx, cycle_number, time, voltage, current, charge_stage,
       if(current IS NULL, NULL, sum(abs(current) * coalesce(stage_step_s, 0) / 3600) OVER stage)
           AS capacity,
       temperature
FROM steps
WINDOW cycle AS (PARTITION BY channel_id, cycle_number),
       stage AS (PARTITION BY channel_id, cycle_number, charge_stage ORDER BY sample_idx)
QUALIFY max(step_s) OVER cycle < 600
    AND bool_or(charge_stage = 1) OVER cycle AND bool_or(charge_stage = 3) OVER cycle
