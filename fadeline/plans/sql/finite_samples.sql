-- The archived samples with null for non-finite readings.
SELECT cell_id, sample_idx, cycle_number, charge_stage,
       if(isfinite(time_s), time_s, NULL) AS time_s,
       if(isfinite(voltage_v), voltage_v, NULL) AS voltage_v,
       if(isfinite(current_a), current_a, NULL) AS current_a,
       if(isfinite(capacity_ah), capacity_ah, NULL) AS capacity_ah,
       if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c
FROM archive_samples
