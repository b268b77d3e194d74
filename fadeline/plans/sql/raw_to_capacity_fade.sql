-- uses: converted_samples
SELECT dataset, batch, cell_name, cycle_number, count(*) AS n_discharge, max(capacity) AS capacity
FROM converted_samples
WHERE charge_stage = 3
GROUP BY ALL
