-- The archived samples with what changed since the cycle's previous sample.
-- uses: finite_samples
SELECT *,
       row_number() OVER cycle AS row_no,
       time_s - lag(time_s) OVER cycle AS step_s,
       lag(voltage_v) OVER cycle AS previous_v,
       lag(current_a) OVER cycle AS previous_a,
       charge_stage IS DISTINCT FROM lag(charge_stage) OVER cycle AS opens_run
FROM finite_samples
WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY sample_idx)
