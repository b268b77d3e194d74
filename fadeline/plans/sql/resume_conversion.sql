-- uses: discover_cell_files, convert_control_logs
SELECT batch, cell_name, if(contains(batch, 'Dataset_1_NCA_battery'), 1, 2) AS finished_in,
       count(sample_idx) AS n_samples, count(DISTINCT cycle_number) AS n_cycles
FROM discover_cell_files LEFT JOIN convert_control_logs USING (batch, cell_name)
WHERE selected AND dataset = 'control'
GROUP BY ALL
