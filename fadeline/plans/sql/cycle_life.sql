-- uses: state_of_health
WITH cycles AS (
    SELECT *, max(soh) OVER (PARTITION BY cell_id ORDER BY cycle_number DESC) AS best_from_here
    FROM state_of_health
    WHERE soh IS NOT NULL
)
SELECT cell_id, max(cycle_number) AS last_cycle, arg_max(soh, cycle_number) AS last_soh,
       last_soh <= 0.8 AS reached, min(cycle_number) FILTER (best_from_here <= 0.8) AS life_cycles,
       min(cycle_number) FILTER (soh <= 0.8) AS first_below
FROM cycles
GROUP BY cell_id
