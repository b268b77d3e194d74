-- uses: capacity_fade
WITH cycles AS (
    SELECT *, if(isfinite(nominal_ah) AND nominal_ah > 0, capacity / nominal_ah, NULL) AS soh
    FROM capacity_fade LEFT JOIN archive_cells USING (cell_id)
    WHERE capacity IS NOT NULL
)
SELECT cell_id, cycle_number, soh,
       if(first_value(capacity) OVER life > 0, capacity / first_value(capacity) OVER life, NULL)
           AS retention,
       sum(soh) OVER life AS equivalent_cycles
FROM cycles
WINDOW life AS (PARTITION BY cell_id ORDER BY cycle_number)
