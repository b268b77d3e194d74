-- uses: stepped_samples
WITH steps AS (
    SELECT cell_id, cycle_number, sample_idx,
           (voltage_v - previous_v) / (current_a - previous_a) AS resistance_ohm
    FROM stepped_samples
    WHERE abs(previous_a) <= 0.01 AND current_a < -0.1 AND step_s BETWEEN 0 AND 10
      AND voltage_v IS NOT NULL AND previous_v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_id, cycle_number ORDER BY sample_idx) = 1
)
SELECT *, if(first_value(resistance_ohm) OVER life > 0,
             resistance_ohm / first_value(resistance_ohm) OVER life, NULL) AS growth
FROM steps
WINDOW life AS (PARTITION BY cell_id ORDER BY cycle_number)
