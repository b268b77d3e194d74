-- uses: control_cycles, control_cycle_verdicts, discover_cell_files, judged_nested_cycles
SELECT dataset, batch, cell_name, cycle_number, n_lines AS n_samples, v.max_gap,
       coalesce(v.max_gap >= 600, true) AS failed_gap, v.n_runs <> 4 AS failed_stages,
       NOT capacity_ok AS failed_capacity
FROM control_cycle_verdicts v
JOIN control_cycles USING (file_id, cycle_number)
JOIN discover_cell_files USING (file_id)
WHERE selected AND dataset = 'control' AND NOT keep
UNION ALL
SELECT * FROM judged_nested_cycles WHERE failed_gap OR failed_stages
