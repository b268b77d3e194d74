-- uses: finite_samples
SELECT cell_id, cycle_number, count(*) AS n_discharge, max(sample_idx) AS last_idx,
       max(capacity_ah) AS capacity
FROM finite_samples
WHERE charge_stage = 3
GROUP BY ALL
