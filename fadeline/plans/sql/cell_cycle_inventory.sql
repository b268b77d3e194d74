WITH cycles AS (
    SELECT cell_id, cycle_number, count(*) AS n,
           cycle_number::BIGINT - lag(cycle_number) OVER life - 1 AS hole
    FROM archive_samples
    GROUP BY cell_id, cycle_number
    WINDOW life AS (PARTITION BY cell_id ORDER BY cycle_number)
)
SELECT cell_id, coalesce(sum(n), 0)::BIGINT AS n_samples, count(cycle_number) AS n_cycles,
       min(cycle_number) AS first_cycle, max(cycle_number) AS last_cycle,
       coalesce(sum(hole), 0)::BIGINT AS n_missing, coalesce(max(hole), 0) AS longest_hole
FROM archive_cells LEFT JOIN cycles USING (cell_id)
GROUP BY cell_id
