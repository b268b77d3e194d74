-- Every cycle of the three gated nested datasets, with the gates that it fails.
-- uses: status_samples, operation_samples, batch_samples
WITH samples AS (
    SELECT 'status' AS dataset, 600 AS limit_s, true AS complete, * FROM status_samples
    UNION ALL BY NAME SELECT 'operation' AS dataset, 600 AS limit_s, * FROM operation_samples
    UNION ALL BY NAME SELECT 'batch' AS dataset, 3600 AS limit_s, * FROM batch_samples
)
SELECT dataset, batch, cell_name, cycle_number, count(*) AS n_samples, max_gap,
       coalesce(max_gap >= limit_s, true) AS failed_gap, NOT complete AS failed_stages,
       false AS failed_capacity
FROM samples
GROUP BY ALL
