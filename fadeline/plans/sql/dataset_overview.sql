-- uses: finite_samples
SELECT dataset, batch, count(DISTINCT cell_id) AS n_cells,
       count(DISTINCT (cell_id, cycle_number)) AS n_cycles, count(*) AS n_samples,
       count(temperature_c) / nullif(count(*), 0) AS temperature_share,
       min(voltage_v) AS min_voltage, max(voltage_v) AS max_voltage,
       min(current_a) AS min_current, max(current_a) AS max_current
FROM finite_samples JOIN archive_cells USING (cell_id)
GROUP BY ROLLUP (dataset, batch)
