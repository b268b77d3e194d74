-- uses: operation_samples
SELECT batch, cell_name, sample_idx, cycle_number, time, voltage, current, charge_stage,
       if(current IS NULL, NULL, sum(abs(current) * coalesce(stage_step_s, 0) / 3600) OVER stage)
           AS capacity,
       temperature, type
FROM operation_samples
WHERE complete AND max_gap < 600
WINDOW stage AS (PARTITION BY batch, cell_name, cycle_number, charge_stage ORDER BY sample_idx)
