-- uses: cycle_life
WITH endings AS (
    SELECT chemistry, if(reached, life_cycles, last_cycle) AS cycle_number,
           count(*) FILTER (reached) AS n_failed, count(*) FILTER (NOT reached) AS n_censored
    FROM cycle_life JOIN archive_cells USING (cell_id)
    WHERE continues_cell_id IS NULL
    GROUP BY ALL
), risks AS (
    SELECT *, (sum(n_failed + n_censored) OVER later)::BIGINT AS n_at_risk
    FROM endings
    WINDOW later AS (PARTITION BY chemistry ORDER BY cycle_number DESC)
)
SELECT chemistry, cycle_number, n_at_risk, n_failed, n_censored,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY chemistry ORDER BY cycle_number)
           AS survival
FROM risks
