-- uses: control_cycles, control_cycle_verdicts
SELECT file_id, cycle_number, n_lines, v.capacity, v.n_runs, v.max_gap, keep
FROM control_cycle_verdicts v JOIN control_cycles USING (file_id, cycle_number)
