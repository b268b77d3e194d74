-- uses: clock_records, discover_cell_files
WITH readings AS (
    SELECT batch, cell_name, (record_pos + 1)::INT AS cycle_number, stamps[1] AS started,
           generate_subscripts(stamps, 1) AS place, unnest(stamps) AS stamp,
           unnest(r.voltage_v) AS v, unnest(r.current_a) AS a,
           unnest(r.capacity_ah) AS q, unnest(r.temperature_c) AS c
    FROM clock_records JOIN discover_cell_files USING (file_id)
    WHERE selected AND dataset = 'clock' AND fault IS NULL
)
SELECT batch, cell_name,
       row_number() OVER (PARTITION BY batch, cell_name ORDER BY cycle_number, place) - 1
           AS sample_idx,
       cycle_number,
       date_diff('second', started, stamp)::DOUBLE AS time,
       if(isfinite(v), v, NULL) AS voltage,
       if(isfinite(a), a, NULL) AS current,
       CASE WHEN a IS NULL OR NOT isfinite(a) THEN 0
            WHEN a > 0.001 THEN 1
            WHEN a < -0.001 THEN 3
            WHEN bool_or(isfinite(a) AND a < -0.001) OVER cycle THEN 4
            ELSE 2 END AS charge_stage,
       if(isfinite(q), q, NULL) AS capacity,
       if(isfinite(c), c, NULL) AS temperature
FROM readings
WINDOW cycle AS (PARTITION BY batch, cell_name, cycle_number ORDER BY place)
