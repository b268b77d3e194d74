-- uses: batch_records
WITH cycles AS (
    SELECT *, list_max([q FOR q IN qd_ah IF isfinite(q)]) AS discharged FROM batch_records
), cells AS (
    SELECT batch, cell_index, max(cycle_pos) + 1 AS extent, count(*) AS n_cycles,
           arg_min_null(discharged, cycle_pos) AS first_qd,
           arg_max_null(discharged, cycle_pos) AS last_qd
    FROM cycles
    GROUP BY ALL
)
SELECT target.cell_index AS target_index, donor.cell_index AS donor_index,
       target.extent AS cycle_offset, donor.n_cycles AS donor_cycles,
       target.last_qd AS qd_before, donor.first_qd AS qd_after
FROM (VALUES (0, 7), (1, 8), (2, 9), (3, 15), (4, 16)) AS links(earlier, later)
JOIN cells target ON target.batch = '2017-05-12' AND target.cell_index = earlier
JOIN cells donor ON donor.batch = '2017-06-30' AND donor.cell_index = later
