-- The samples of dataset batch before gating, with their cycle's measures.
-- uses: stitched_records
WITH readings AS (
    SELECT batch, cell_name, cycle_number, t_min[1] AS started,
           generate_subscripts(t_min, 1) AS place, unnest(t_min) AS t, unnest(voltage_v) AS v,
           unnest(current_a) AS a, unnest(temperature_c) AS c,
           unnest(qc_ah) AS qc, unnest(qd_ah) AS qd
    FROM stitched_records
    WHERE covered AND shortest = longest
), samples AS (
    SELECT batch, cell_name,
           row_number() OVER (PARTITION BY batch, cell_name ORDER BY cycle_number, place) - 1
               AS sample_idx,
           cycle_number,
           if(isfinite(t) AND isfinite(started), t * 60 - started * 60, NULL) AS time,
           if(isfinite(v), v, NULL) AS voltage,
           if(isfinite(a), a, NULL) AS current,
           if(isfinite(c), c, NULL) AS temperature,
           if(isfinite(qc), qc, NULL) AS charge_capacity,
           if(isfinite(qd), qd, NULL) AS discharge_capacity
    FROM readings
), steps AS (
    SELECT *, time - lag(time) OVER ordered AS step_s,
           coalesce(last_value(CASE WHEN current > 0.01 THEN 1 WHEN current < -0.01 THEN 3 END
                               IGNORE NULLS) OVER ordered, 1) AS charge_stage
    FROM samples
    WINDOW ordered AS (PARTITION BY batch, cell_name, cycle_number ORDER BY sample_idx)
)
SELECT *, max(step_s) OVER cycle AS max_gap, count(DISTINCT charge_stage) OVER cycle = 2 AS complete
FROM steps
WINDOW cycle AS (PARTITION BY batch, cell_name, cycle_number)
