-- uses: control_lines, control_cycle_verdicts, discover_cell_files
SELECT batch, cell_name, line_no AS sample_idx, cycle_number,
       time_s - first_value(time_s IGNORE NULLS) OVER cycle AS time,
       voltage, current, charge_stage, control_lines.capacity
FROM control_lines
JOIN control_cycle_verdicts USING (file_id, cycle_number)
JOIN discover_cell_files USING (file_id)
WHERE keep AND selected AND dataset = 'control'
WINDOW cycle AS (PARTITION BY file_id, cycle_number ORDER BY line_no)
