-- uses: batch_samples
WITH kept AS (
    SELECT *, if(charge_stage = 1, charge_capacity, discharge_capacity) AS counter
    FROM batch_samples
    WHERE complete AND max_gap < 3600
)
SELECT batch, cell_name, sample_idx, cycle_number, time, voltage, current, charge_stage,
       counter - min(counter) OVER stage AS capacity,
       temperature, charge_capacity, discharge_capacity
FROM kept
WINDOW stage AS (PARTITION BY batch, cell_name, cycle_number, charge_stage)
