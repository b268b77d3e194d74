-- uses: clock_records, operation_records, batch_records
SELECT 'clock' AS dataset, file_id, NULL::VARCHAR AS batch, NULL::BIGINT AS cell_index,
       record_pos, fault, shortest, longest
FROM clock_records
WHERE fault IS NOT NULL
UNION ALL
SELECT 'operation', file_id, NULL, NULL, record_pos, 'ragged', shortest, longest
FROM operation_records
WHERE cycling AND shortest < longest
UNION ALL
SELECT 'batch', NULL, batch, cell_index, cycle_pos, 'ragged', shortest, longest
FROM batch_records
WHERE shortest < longest
