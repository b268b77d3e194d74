-- uses: converted_samples
SELECT dataset, batch, cell_name, count(*) AS n_samples,
       count(*) FILTER (charge_stage = 3) AS n_discharge, count(temperature) AS n_temperature,
       count(DISTINCT cycle_number) AS n_cycles, min(cycle_number) AS first_cycle,
       max(cycle_number) AS last_cycle, max(capacity) AS max_capacity
FROM converted_samples
GROUP BY ALL
