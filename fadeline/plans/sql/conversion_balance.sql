-- uses: raw_sample_counts, rejected_cycles
WITH raw AS (
    SELECT dataset, coalesce(sum(n), 0)::BIGINT AS n_raw,
           coalesce(sum(n) FILTER (NOT covered), 0)::BIGINT AS n_excluded,
           coalesce(sum(n) FILTER (covered AND NOT usable), 0)::BIGINT AS n_unusable
    FROM unnest(['control', 'clock', 'status', 'operation', 'batch']) AS datasets(dataset)
    LEFT JOIN raw_sample_counts USING (dataset)
    GROUP BY dataset
), gated AS (
    SELECT dataset, sum(n_samples)::BIGINT AS n FROM rejected_cycles GROUP BY dataset
)
SELECT raw.*, coalesce(n, 0) AS n_gated, n_raw - n_excluded - n_unusable - n_gated AS n_written
FROM raw LEFT JOIN gated USING (dataset)
