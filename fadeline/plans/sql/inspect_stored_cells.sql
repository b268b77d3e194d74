-- uses: converted_samples
WITH chosen AS (
    SELECT * FROM converted_samples
    WHERE dataset || '/' || batch || '/' || cell_name
          IN ('control/Dataset_3_NCM_NCA_battery/T25-07_1-#0', 'batch/2017-05-12/#1')
)
SELECT dataset, batch, cell_name, 'cycle' AS curve, cycle_number, sample_idx, time, voltage,
       current, NULL::DOUBLE AS capacity
FROM chosen WHERE cycle_number = 2
UNION ALL BY NAME
SELECT dataset, batch, cell_name, 'fade' AS curve, cycle_number, max(capacity) AS capacity
FROM chosen WHERE charge_stage = 3
GROUP BY ALL
