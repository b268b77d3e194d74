-- uses: finite_samples
SELECT cell_id, cycle_number, max(capacity_ah) AS capacity
FROM finite_samples
WHERE charge_stage = 3
GROUP BY ALL
