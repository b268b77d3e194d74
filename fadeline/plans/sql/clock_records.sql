-- Every clock cycle with its vector lengths and its fault.
WITH records AS (
    SELECT file_id, generate_subscripts(cycles, 1) - 1 AS record_pos, unnest(cycles) AS r
    FROM clock_cells
), measured AS (
    SELECT *,
           [coalesce(n, 0) FOR n IN [len(r.system_time), len(r.voltage_v), len(r.current_a),
                                     len(r.temperature_c), len(r.capacity_ah)]] AS lengths,
           [if(regexp_full_match(s, '\d{4}-\d\d?-\d\d?,([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                   AND NOT prefix(s, '0000'),
               try_strptime(s, '%Y-%m-%d,%H:%M:%S'), NULL) FOR s IN r.system_time] AS stamps
    FROM records
)
SELECT file_id, record_pos, r, stamps,
       list_min(lengths)::INT AS shortest,
       list_max(lengths)::INT AS longest,
       CASE WHEN shortest < longest THEN 'ragged'
            WHEN list_count(stamps) < longest THEN 'bad_stamp' END AS fault
FROM measured
