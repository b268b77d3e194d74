-- uses: discharge_points
WITH steps AS (
    SELECT *, lag(voltage_v) OVER cycle AS previous_v, lag(capacity_ah) OVER cycle AS previous_ah
    FROM discharge_points
    WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY sample_idx)
), crossings AS (
    SELECT cell_id, cycle_number, level_mv::INT AS level_mv,
           arg_min(previous_ah + (capacity_ah - previous_ah) * (previous_v - level_mv / 1000)
                                 / (previous_v - voltage_v), sample_idx) AS capacity
    FROM steps
    JOIN generate_series(2000, 4200, 50) AS levels(level_mv)
      ON previous_v > level_mv / 1000 AND voltage_v <= level_mv / 1000
    GROUP BY ALL
)
SELECT here.*, (here.capacity - above.capacity) / 0.05 AS dq_dv
FROM crossings here
LEFT JOIN crossings above
  ON above.cell_id = here.cell_id AND above.cycle_number = here.cycle_number
 AND above.level_mv = here.level_mv + 50
