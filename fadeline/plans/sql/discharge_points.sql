-- The complete readings under load.
-- uses: finite_samples
SELECT *
FROM finite_samples
WHERE charge_stage = 3 AND current_a < -0.01 AND voltage_v IS NOT NULL AND capacity_ah IS NOT NULL
