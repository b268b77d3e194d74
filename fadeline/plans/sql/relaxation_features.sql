-- uses: finite_samples
WITH rests AS (
    SELECT *
    FROM finite_samples
    QUALIFY charge_stage = 2 AND voltage_v IS NOT NULL
        AND sample_idx > max(sample_idx) FILTER (charge_stage = 1)
                             OVER (PARTITION BY cell_id, cycle_number)
), centred AS (
    SELECT *, voltage_v - avg(voltage_v) OVER (PARTITION BY cell_id, cycle_number) AS deviation
    FROM rests
)
SELECT cell_id, cycle_number, count(*) AS n_points, max(voltage_v) AS max_voltage,
       avg(voltage_v) AS mean_voltage,
       arg_min(voltage_v, sample_idx) - arg_max(voltage_v, sample_idx) AS voltage_drop,
       if(min(voltage_v) = max(voltage_v), 0, avg(deviation ^ 2)) AS variance,
       avg(deviation ^ 3) / nullif(variance, 0) ^ 1.5 AS skewness
FROM centred
GROUP BY cell_id, cycle_number
HAVING count(*) >= 3
