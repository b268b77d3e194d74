-- uses: state_of_health
WITH rates AS (
    SELECT cell_id, -regr_slope(soh, cycle_number) AS rate
    FROM state_of_health
    GROUP BY cell_id
    HAVING count(soh) >= 3
)
SELECT chemistry, if(isfinite(ambient_c), ambient_c, NULL) AS ambient_c,
       if(isfinite(charge_rate), charge_rate, NULL) AS charge_rate,
       count(*) AS n_cells, avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM rates JOIN archive_cells USING (cell_id)
GROUP BY ALL
