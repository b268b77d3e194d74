-- The measures and the capacity rule of every control cycle.
-- uses: control_lines
WITH steps AS (
    SELECT *,
           time_s - lag(time_s) OVER cycle AS step_s,
           charge_stage IS DISTINCT FROM lag(charge_stage) OVER cycle AS opens_run
    FROM control_lines
    WHERE cycle_number IS NOT NULL
    WINDOW cycle AS (PARTITION BY file_id, cycle_number ORDER BY line_no)
)
SELECT file_id, cycle_number,
       CASE WHEN contains(file_path, 'Dataset_1_NCA_battery') THEN 'range'
            WHEN contains(file_path, 'Dataset_2_NCM_battery') THEN 'floor'
            WHEN contains(file_path, 'Dataset_3_NCM_NCA_battery') THEN 'drift'
            ELSE 'any' END AS rule,
       count(*) AS n_lines,
       max(capacity) FILTER (charge_stage = 3) AS capacity,
       count(*) FILTER (opens_run) AS n_runs,
       max(step_s) AS max_gap
FROM steps LEFT JOIN source_files USING (file_id)
GROUP BY ALL
