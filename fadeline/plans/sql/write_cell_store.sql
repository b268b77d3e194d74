-- uses: finite_samples
SELECT dataset, batch, cell_name, count(*) AS n_samples, count(DISTINCT cycle_number) AS n_cycles,
       min(sample_idx) AS first_idx, max(sample_idx) AS last_idx,
       count(temperature_c) AS n_temperature, sum(voltage_v) AS voltage_sum
FROM finite_samples JOIN archive_cells USING (cell_id)
GROUP BY ALL
