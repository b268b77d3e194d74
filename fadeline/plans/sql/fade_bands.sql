-- uses: state_of_health
SELECT chemistry, cycle_number, count(*) AS n_cells, quantile_cont(soh, 0.1) AS p10,
       quantile_cont(soh, 0.5) AS p50, quantile_cont(soh, 0.9) AS p90
FROM state_of_health JOIN archive_cells USING (cell_id)
WHERE soh IS NOT NULL AND continues_cell_id IS NULL
GROUP BY ALL
