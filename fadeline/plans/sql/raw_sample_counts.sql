-- Raw samples per line or record, and whether a conversion covers and can use them.
-- uses: control_lines, clock_records, operation_records, stitched_records, discover_cell_files
WITH by_file AS (
    SELECT 'control' AS dataset, file_id, 1 AS n, cycle_number IS NOT NULL AS usable
    FROM control_lines
    UNION ALL SELECT 'clock', file_id, longest, fault IS NULL FROM clock_records
    UNION ALL SELECT 'status', file_id, len(unnest(map_values(cycles))), true FROM status_cells
    UNION ALL SELECT 'operation', file_id, longest, used FROM operation_records
)
SELECT dataset, n, coalesce(selected, false) AS covered, usable
FROM by_file LEFT JOIN discover_cell_files USING (dataset, file_id)
UNION ALL
SELECT 'batch', longest, covered, shortest = longest FROM stitched_records
