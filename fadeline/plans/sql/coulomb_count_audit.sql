-- uses: finite_samples
WITH steps AS (
    SELECT *, time_s - lag(time_s) OVER cycle AS step_s
    FROM finite_samples
    WHERE charge_stage = 3
    WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY sample_idx)
)
SELECT cell_id, cycle_number, coalesce(sum(abs(current_a) * step_s / 3600), 0) AS integrated_ah,
       max(capacity_ah) - min(capacity_ah) AS counter_ah,
       integrated_ah / nullif(counter_ah, 0) AS ratio,
       coalesce(ratio < 0.98 OR ratio > 1.02, true) AS suspect
FROM steps
GROUP BY cell_id, cycle_number
