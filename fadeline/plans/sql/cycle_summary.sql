-- uses: stepped_samples
SELECT cell_id, cycle_number,
       max(capacity_ah) FILTER (charge_stage = 1) AS charge_ah,
       max(capacity_ah) FILTER (charge_stage = 3) AS discharge_ah,
       if(charge_ah > 0, discharge_ah / charge_ah, NULL) AS coulombic_efficiency,
       sum(if(step_s > 0 AND charge_stage = 1, step_s, 0)) AS charge_s,
       sum(if(step_s > 0 AND charge_stage = 3, step_s, 0)) AS discharge_s,
       sum(if(step_s > 0 AND charge_stage IN (2, 4), step_s, 0)) AS rest_s,
       min(voltage_v) AS min_voltage, max(voltage_v) AS max_voltage,
       avg(temperature_c) AS mean_temperature, max(temperature_c) AS max_temperature
FROM stepped_samples
GROUP BY cell_id, cycle_number
