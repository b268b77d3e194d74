-- The converted samples of the four datasets that have one file per cell.
-- uses: convert_control_logs, convert_clock_cells, convert_status_cells, convert_operation_cells
SELECT 'control' AS dataset, * FROM convert_control_logs
UNION ALL BY NAME SELECT 'clock' AS dataset, * FROM convert_clock_cells
UNION ALL BY NAME SELECT 'status' AS dataset, * FROM convert_status_cells
UNION ALL BY NAME SELECT 'operation' AS dataset, * FROM convert_operation_cells
