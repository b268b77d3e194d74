-- uses: finite_samples
WITH bucketed AS (
    SELECT *, ((row_number() OVER (PARTITION BY cell_id ORDER BY sample_idx) - 1) * 200
               // count(*) OVER (PARTITION BY cell_id))::INT AS bucket
    FROM finite_samples
)
SELECT cell_id, bucket, count(*) AS n_samples, min(sample_idx) AS first_idx,
       min(cycle_number) AS first_cycle, max(cycle_number) AS last_cycle,
       min(voltage_v) AS min_voltage, max(voltage_v) AS max_voltage,
       min(current_a) AS min_current, max(current_a) AS max_current
FROM bucketed
GROUP BY ALL
