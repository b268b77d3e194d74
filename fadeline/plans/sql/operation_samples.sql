-- The samples of dataset operation before gating, with their cycle's measures.
-- uses: operation_records, discover_cell_files
WITH readings AS (
    SELECT batch, cell_name, record_pos, cycle_number, op_type, r.time_s[1] AS started,
           generate_subscripts(r.time_s, 1) AS place, unnest(r.time_s) AS t,
           unnest(r.voltage_v) AS v, unnest(r.current_a) AS a, unnest(r.temperature_c) AS c
    FROM operation_records JOIN discover_cell_files USING (file_id)
    WHERE selected AND dataset = 'operation' AND used
), samples AS (
    SELECT batch, cell_name,
           row_number() OVER (PARTITION BY batch, cell_name ORDER BY record_pos, place) - 1
               AS sample_idx,
           cycle_number,
           if(isfinite(t) AND isfinite(started), t - started, NULL) AS time,
           if(isfinite(v), v, NULL) AS voltage,
           if(isfinite(a), a, NULL) AS current,
           if(op_type = 'charge', 1, 3) AS charge_stage,
           if(isfinite(c), c, NULL) AS temperature,
           op_type AS type
    FROM readings
), steps AS (
    SELECT *,
           time - lag(time) OVER (PARTITION BY batch, cell_name, cycle_number
                                  ORDER BY sample_idx) AS step_s,
           time - lag(time) OVER (PARTITION BY batch, cell_name, cycle_number, charge_stage
                                  ORDER BY sample_idx) AS stage_step_s
    FROM samples
)
SELECT *, max(step_s) OVER cycle AS max_gap, count(DISTINCT charge_stage) OVER cycle = 2 AS complete
FROM steps
WINDOW cycle AS (PARTITION BY batch, cell_name, cycle_number)
