-- uses: finite_samples
WITH readings AS (
    SELECT *, 'voltage' AS signal, voltage_v AS reading, voltage_v BETWEEN 1 AND 5 AS plausible
    FROM finite_samples
    UNION ALL
    SELECT *, 'temperature', temperature_c, temperature_c BETWEEN -60 AND 150 FROM finite_samples
), surrounded AS (
    SELECT *,
           lag(if(plausible, {x: sample_idx, y: reading}, NULL) IGNORE NULLS) OVER stage AS a,
           lead(if(plausible, {x: sample_idx, y: reading}, NULL) IGNORE NULLS) OVER stage AS b
    FROM readings
    WINDOW stage AS (PARTITION BY cell_id, cycle_number, charge_stage, signal ORDER BY sample_idx)
)
SELECT cell_id, sample_idx, signal, cycle_number, reading,
       coalesce(a.y + (b.y - a.y) * (sample_idx - a.x) / (b.x - a.x), a.y, b.y) AS repaired
FROM surrounded
WHERE NOT plausible
