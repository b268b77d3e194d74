-- uses: incremental_capacity
WITH shifts AS (
    SELECT cell_id, late.capacity - early.capacity AS shift
    FROM incremental_capacity early JOIN incremental_capacity late USING (cell_id, level_mv)
    WHERE early.cycle_number = 2 AND late.cycle_number = 10
)
SELECT cell_id, count(*) AS n_levels, min(shift) AS min_shift, avg(shift) AS mean_shift,
       var_pop(shift) AS shift_variance
FROM shifts
GROUP BY cell_id
HAVING count(*) >= 2
