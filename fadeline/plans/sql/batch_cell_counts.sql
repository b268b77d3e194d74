-- uses: batch_records
WITH cells AS (
    SELECT batch, cell_index, is_excluded, count(*) AS cycles FROM batch_records GROUP BY ALL
)
SELECT batch, count(*) AS n_cells, count(*) FILTER (NOT is_excluded) AS n_valid_cells,
       sum(cycles)::BIGINT AS n_cycles, sum(if(is_excluded, 0, cycles))::BIGINT AS n_valid_cycles,
       max(cycles) AS max_cycles
FROM cells
GROUP BY batch
