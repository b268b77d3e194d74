-- Every operation with its vector lengths, whether it is used, and its cycle.
WITH records AS (
    SELECT file_id, generate_subscripts(operations, 1) - 1 AS record_pos, unnest(operations) AS op
    FROM operation_cells
), measured AS (
    SELECT file_id, record_pos, op.op_type, op.readings AS r,
           [coalesce(n, 0) FOR n IN [len(op.readings.time_s), len(op.readings.voltage_v),
                                     len(op.readings.current_a), len(op.readings.temperature_c)]]
               AS lengths
    FROM records
), judged AS (
    SELECT *, list_min(lengths)::INT AS shortest, list_max(lengths)::INT AS longest,
           coalesce(op_type IN ('charge', 'discharge'), false) AS cycling,
           cycling AND shortest = longest AND longest > 0 AS used
    FROM measured
)
SELECT *, if(used, count(*) FILTER (used AND op_type = 'charge') OVER file, NULL)::INT
              AS cycle_number
FROM judged
WINDOW file AS (PARTITION BY file_id ORDER BY record_pos)
