-- uses: control_cycles, capacity_drift_gate
SELECT file_id, cycle_number, rule, c.capacity,
       coalesce(CASE rule WHEN 'range' THEN c.capacity BETWEEN 2.5 AND 3.5
                          WHEN 'floor' THEN c.capacity >= 2.5
                          WHEN 'drift' THEN accepted
                          ELSE c.capacity IS NOT NULL END, false) AS capacity_ok,
       n_runs, max_gap,
       capacity_ok AND n_runs = 4 AND coalesce(max_gap < 600, false) AS keep
FROM control_cycles c LEFT JOIN capacity_drift_gate USING (file_id, cycle_number)
