-- uses: capacity_fade
WITH windows AS (
    SELECT *, list_sort(list(capacity) OVER nearby) AS around
    FROM capacity_fade
    WHERE capacity IS NOT NULL
    WINDOW nearby AS (PARTITION BY cell_id ORDER BY cycle_number
                      ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT cell_id, cycle_number, capacity,
       (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS smoothed,
       abs(capacity - smoothed) > 0.05 * abs(smoothed) AS outlier
FROM windows
