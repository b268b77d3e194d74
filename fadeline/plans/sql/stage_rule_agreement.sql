-- uses: control_lines
WITH labelled AS (
    SELECT file_id, charge_stage AS control_stage,
           CASE WHEN current IS NULL THEN 0
                WHEN current > 0.001 THEN 1
                WHEN current < -0.001 THEN 3
                WHEN bool_or(current < -0.001) OVER cycle THEN 4
                ELSE 2 END AS split_stage,
           coalesce(last_value(CASE WHEN current > 0.01 THEN 1 WHEN current < -0.01 THEN 3 END
                               IGNORE NULLS) OVER cycle, 1) AS fill_stage
    FROM control_lines
    WHERE cycle_number IS NOT NULL
    WINDOW cycle AS (PARTITION BY file_id, cycle_number ORDER BY line_no)
)
SELECT control_stage, split_stage, fill_stage, count(*) AS n_lines,
       count(DISTINCT file_id) AS n_files
FROM labelled
GROUP BY ALL
