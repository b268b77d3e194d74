-- The batch cycles under their final cell and cycle number.
-- uses: batch_records, continuation_seams
SELECT batch_records.* EXCLUDE (batch, is_excluded),
       if(donor_index IS NULL, batch, '2017-05-12') AS batch,
       '#' || (coalesce(target_index, cell_index) + 1) AS cell_name,
       (cycle_pos + 1 + coalesce(cycle_offset, 0))::INT AS cycle_number,
       donor_index IS NOT NULL OR NOT is_excluded AS covered
FROM batch_records LEFT JOIN continuation_seams ON batch = '2017-06-30' AND cell_index = donor_index
