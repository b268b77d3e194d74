-- uses: capacity_fade, stitch_continuation_chains
WITH RECURSIVE main_path AS (
    SELECT first(cell_id ORDER BY last_cycle DESC, cell_id DESC) AS cell_id
    FROM stitch_continuation_chains
    WHERE root_cell_id IS NOT NULL
    GROUP BY root_cell_id
    UNION ALL
    SELECT continues_cell_id FROM main_path JOIN archive_cells USING (cell_id)
    WHERE continues_cell_id IS NOT NULL
)
SELECT root_cell_id, cell_id, cycle_number, cycle_offset + cycle_number AS age_cycles, capacity,
       root_cell_id IS NOT NULL AND cell_id IN (SELECT cell_id FROM main_path) AS on_main_path
FROM capacity_fade LEFT JOIN stitch_continuation_chains USING (cell_id)
