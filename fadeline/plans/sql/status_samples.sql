-- The unified samples of dataset status before gating, with their cycle's largest step.
-- uses: discover_cell_files
WITH entries AS (
    SELECT batch, cell_name, unnest(map_keys(cycles)) AS cycle_number,
           unnest(map_values(cycles)) AS readings
    FROM status_cells JOIN discover_cell_files USING (file_id)
    WHERE selected AND dataset = 'status'
), elements AS (
    SELECT batch, cell_name, cycle_number, readings[1].time_s AS started,
           generate_subscripts(readings, 1) AS place, unnest(readings) AS r
    FROM entries
), samples AS (
    SELECT batch, cell_name,
           row_number() OVER (PARTITION BY batch, cell_name ORDER BY cycle_number, place) - 1
               AS sample_idx,
           cycle_number,
           if(isfinite(r.time_s) AND isfinite(started), r.time_s - started, NULL) AS time,
           if(isfinite(r.voltage_v), r.voltage_v, NULL) AS voltage,
           if(isfinite(r.current_ma), r.current_ma / 1000, NULL) AS current,
           if(contains(translate(r.status_text, 'DISCHARGE', 'discharge'), 'discharge'), 3, 1)
               AS charge_stage,
           if(isfinite(r.capacity_mah), r.capacity_mah / 1000, NULL) AS capacity
    FROM elements
), steps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY batch, cell_name, cycle_number
                                     ORDER BY sample_idx) AS step_s
    FROM samples
)
SELECT *, max(step_s) OVER (PARTITION BY batch, cell_name, cycle_number) AS max_gap FROM steps
