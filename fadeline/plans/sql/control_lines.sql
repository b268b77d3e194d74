-- The distinct log lines with finite readings, their stage and their capacity.
WITH lines AS (
    SELECT DISTINCT file_id, line_no, cycle_number,
           if(isfinite(time_s), time_s, NULL) AS time_s,
           if(isfinite(ecell_v), ecell_v, NULL) AS voltage,
           if(isfinite(current_ma), current_ma / 1000, NULL) AS current,
           (if(isfinite(q_charge_mah), q_charge_mah, 0)
               + if(isfinite(q_discharge_mah), q_discharge_mah, 0)) / 1000 AS capacity,
           CASE WHEN isfinite(control_ma) AND control_ma < -1e-5 THEN 3
                WHEN isfinite(control_ma) AND control_ma > 1e-5 THEN 1
                WHEN isfinite(control_v) AND control_v > 1e-5 THEN 1 END AS active
    FROM control_log
)
SELECT * EXCLUDE (active),
       coalesce(active, last_value(active IGNORE NULLS) OVER file + 1, 2) AS charge_stage
FROM lines
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
