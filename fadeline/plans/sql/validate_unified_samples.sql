-- uses: stepped_samples
WITH checked AS (
    SELECT cell_id, sample_idx,
           unnest([
               if(time_s IS NULL OR voltage_v IS NULL OR current_a IS NULL OR capacity_ah IS NULL,
                  'missing_value', NULL),
               if(charge_stage NOT BETWEEN 1 AND 4, 'unknown_stage', NULL),
               if(row_no = 1 AND time_s <> 0, 'time_not_from_zero', NULL),
               if(step_s < 0, 'time_backwards', NULL),
               if(charge_stage = 1 AND current_a < -0.01 OR charge_stage = 3 AND current_a > 0.01,
                  'current_sign', NULL),
               if(capacity_ah < 0, 'negative_capacity', NULL)
           ]) AS rule,
           cycle_number
    FROM stepped_samples
)
SELECT * FROM checked WHERE rule IS NOT NULL
