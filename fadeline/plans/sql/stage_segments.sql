-- uses: stepped_samples
WITH numbered AS (
    SELECT *, (count(*) FILTER (opens_run) OVER cycle)::INT AS segment_no
    FROM stepped_samples
    WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY sample_idx)
)
SELECT cell_id, cycle_number, segment_no, charge_stage, min(sample_idx) AS first_idx,
       count(*) AS n_samples,
       arg_max_null(time_s, sample_idx) - arg_min_null(time_s, sample_idx) AS duration_s,
       arg_min_null(voltage_v, sample_idx) AS start_voltage,
       arg_max_null(voltage_v, sample_idx) AS end_voltage,
       max(capacity_ah) AS capacity
FROM numbered
GROUP BY ALL
