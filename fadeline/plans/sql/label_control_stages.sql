-- uses: control_lines
SELECT file_id, line_no, charge_stage FROM control_lines
