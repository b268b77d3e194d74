-- uses: finite_samples
WITH steps AS (
    SELECT *, greatest(time_s - lag(time_s IGNORE NULLS) OVER cycle, 0) AS advance
    FROM finite_samples
    WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY sample_idx)
)
SELECT cell_id, sample_idx, cycle_number,
       if(time_s IS NULL, NULL, sum(advance) OVER cycle) AS time,
       CASE WHEN current_a IS NULL THEN 0
            WHEN current_a > 0.001 THEN 1
            WHEN current_a < -0.001 THEN 3
            WHEN bool_or(current_a < -0.001) OVER cycle THEN 4
            ELSE 2 END AS charge_stage,
       capacity_ah - min(capacity_ah) OVER (PARTITION BY cell_id, cycle_number, steps.charge_stage)
           AS capacity
FROM steps
WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY sample_idx)
