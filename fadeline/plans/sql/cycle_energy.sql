-- uses: stepped_samples
WITH energies AS (
    SELECT *, if(step_s >= 0 AND step_s < 600, voltage_v * abs(current_a) * step_s / 3600, 0) AS wh
    FROM stepped_samples
), cycles AS (
    SELECT cell_id, cycle_number,
           coalesce(sum(wh) FILTER (charge_stage = 1), 0) AS charge_wh,
           coalesce(sum(wh) FILTER (charge_stage = 3), 0) AS discharge_wh
    FROM energies
    GROUP BY ALL
)
SELECT *, if(charge_wh > 0, discharge_wh / charge_wh, NULL) AS energy_efficiency,
       sum(discharge_wh) OVER (PARTITION BY cell_id ORDER BY cycle_number) AS throughput_wh
FROM cycles
