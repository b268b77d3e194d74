-- uses: control_cycle_verdicts
WITH trials AS (
    SELECT *, unnest([300, 600, 1200, 3600, 7200]) AS limit_s FROM control_cycle_verdicts
)
SELECT rule, limit_s, count(*) AS n_cycles, count(*) FILTER (max_gap < limit_s) AS n_continuous,
       count(*) FILTER (max_gap < limit_s AND capacity_ok AND n_runs = 4) AS n_kept,
       count(DISTINCT file_id) FILTER (max_gap < limit_s AND capacity_ok AND n_runs = 4)
           AS n_files_kept
FROM trials
GROUP BY ALL
