WITH RECURSIVE records AS (
    SELECT cell_id, continues_cell_id, coalesce(max(cycle_number), 0)::BIGINT AS extent
    FROM archive_cells LEFT JOIN archive_samples USING (cell_id)
    GROUP BY ALL
), chains AS (
    SELECT cell_id, cell_id AS root_cell_id, 0 AS depth, 0::BIGINT AS cycle_offset,
           extent AS last_cycle
    FROM records
    WHERE continues_cell_id IS NULL OR continues_cell_id NOT IN (SELECT cell_id FROM archive_cells)
    UNION ALL
    SELECT records.cell_id, root_cell_id, depth + 1, last_cycle, last_cycle + extent
    FROM chains JOIN records ON records.continues_cell_id = chains.cell_id
)
SELECT cell_id, root_cell_id, depth, cycle_offset, last_cycle
FROM archive_cells LEFT JOIN chains USING (cell_id)
