-- uses: realign_unified_samples, finite_samples
WITH knots AS (
    SELECT cell_id, cycle_number, time, voltage_v, current_a
    FROM realign_unified_samples JOIN finite_samples USING (cell_id, cycle_number, sample_idx)
    WHERE time IS NOT NULL AND voltage_v IS NOT NULL AND current_a IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_id, cycle_number, time
                               ORDER BY sample_idx DESC) = 1
), spans AS (
    SELECT *, lead(time) OVER cycle AS next_time, lead(voltage_v) OVER cycle AS next_v,
           lead(current_a) OVER cycle AS next_a
    FROM knots
    WINDOW cycle AS (PARTITION BY cell_id, cycle_number ORDER BY time)
), points AS (
    SELECT cell_id, cycle_number, min(time) AS earliest, max(time) AS latest,
           unnest(range(32))::INT AS point_no
    FROM knots
    GROUP BY cell_id, cycle_number
    HAVING count(*) >= 2
), grid AS (
    SELECT *, earliest + (latest - earliest) * point_no / 31 AS time FROM points
), located AS (
    SELECT grid.*, voltage_v, current_a, next_v, next_a,
           (grid.time - spans.time) / (next_time - spans.time) AS progress
    FROM grid ASOF JOIN spans USING (cell_id, cycle_number, time)
)
SELECT cell_id, cycle_number, point_no, time,
       voltage_v + coalesce((next_v - voltage_v) * progress, 0) AS voltage,
       current_a + coalesce((next_a - current_a) * progress, 0) AS current
FROM located
