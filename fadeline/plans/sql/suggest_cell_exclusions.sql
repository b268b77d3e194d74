-- uses: capacity_outliers, stitch_continuation_chains
WITH records AS (
    SELECT cell_id, root_cell_id, count_if(outlier) AS n_outliers, count(smoothed) AS n_cycles,
           min(if(isfinite(nominal_ah) AND nominal_ah > 0, smoothed / nominal_ah, NULL)) AS soh
    FROM archive_cells
    JOIN stitch_continuation_chains USING (cell_id)
    LEFT JOIN capacity_outliers USING (cell_id)
    GROUP BY ALL
), cells AS (
    SELECT cell_id, root_cell_id, min(soh) OVER chain AS lowest_soh,
           (sum(n_outliers) OVER chain)::DOUBLE / nullif(sum(n_cycles) OVER chain, 0)
               AS outlier_share
    FROM records
    WINDOW chain AS (PARTITION BY coalesce(root_cell_id, cell_id))
)
SELECT cell_id,
       CASE WHEN root_cell_id IS DISTINCT FROM cell_id THEN 'continued'
            WHEN lowest_soh IS NULL THEN 'unmeasured'
            WHEN outlier_share > 0.1 THEN 'noisy'
            WHEN lowest_soh > 0.8 THEN 'unfinished' END AS reason,
       lowest_soh, outlier_share
FROM cells
WHERE reason IS NOT NULL
