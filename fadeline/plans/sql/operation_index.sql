-- uses: operation_records
SELECT file_id, record_pos::INT AS op_idx, op_type, lengths[1]::INT AS n_samples, used, cycle_number
FROM operation_records
