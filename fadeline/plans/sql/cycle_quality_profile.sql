-- uses: stepped_samples
SELECT cell_id, cycle_number, count(*) AS n_samples,
       array_to_string(list_sort(list(DISTINCT charge_stage)), ',') AS stages,
       count(*) FILTER (opens_run) AS n_runs, max(step_s) AS max_gap,
       bool_or(charge_stage = 1) AND bool_or(charge_stage = 3) AS complete,
       n_runs = 4 AS four_runs, coalesce(max_gap < 600, false) AS continuous
FROM stepped_samples
GROUP BY cell_id, cycle_number
