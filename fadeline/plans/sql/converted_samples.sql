-- The converted samples of all five datasets.
-- uses: file_per_cell_samples, convert_batch_cells
SELECT * FROM file_per_cell_samples
UNION ALL BY NAME SELECT 'batch' AS dataset, * FROM convert_batch_cells
