-- uses: capacity_outliers
WITH chords AS (
    SELECT cell_id, count(*) AS n_points, min(cycle_number) AS x0, max(cycle_number) AS x1,
           arg_min(smoothed, cycle_number) AS y0, arg_max(smoothed, cycle_number) AS y1
    FROM capacity_outliers
    GROUP BY cell_id
    HAVING count(*) >= 10
), heights AS (
    SELECT *, smoothed - (y0 + (y1 - y0) * (cycle_number - x0) / (x1 - x0)) AS height
    FROM capacity_outliers JOIN chords USING (cell_id)
), marked AS (
    SELECT *, max(height) OVER cell > 1e-9 AND max(height) OVER cell - height <= 1e-9 AS at_top
    FROM heights
    WINDOW cell AS (PARTITION BY cell_id)
)
SELECT cell_id, n_points, min(cycle_number) FILTER (at_top) AS knee_cycle,
       arg_min(smoothed, cycle_number) FILTER (at_top) AS knee_capacity,
       arg_min(height, cycle_number) FILTER (at_top) AS knee_height
FROM marked
GROUP BY ALL
