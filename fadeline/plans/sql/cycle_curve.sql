-- uses: finite_samples
SELECT cell_id, sample_idx, time_s AS time, voltage_v AS voltage, current_a AS current
FROM finite_samples
WHERE cycle_number = 10
