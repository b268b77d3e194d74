-- uses: finite_samples
WITH charges AS (
    SELECT cell_id, cycle_number,
           list({t: time_s, v: voltage_v, a: current_a, q: capacity_ah} ORDER BY sample_idx) AS path
    FROM finite_samples
    WHERE charge_stage = 1 AND current_a > 0.01
      AND time_s IS NOT NULL AND voltage_v IS NOT NULL AND capacity_ah IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, path[1] AS opening, path[-1] AS closing,
           [p FOR p IN path IF p.v >= path[-1].v - 0.005][1] AS switching
    FROM charges
)
SELECT cell_id, cycle_number, closing.v AS top_voltage,
       switching.t - opening.t AS cc_s, closing.t - switching.t AS cv_s,
       switching.q - opening.q AS cc_ah, closing.q - switching.q AS cv_ah, closing.a AS end_current
FROM marked
