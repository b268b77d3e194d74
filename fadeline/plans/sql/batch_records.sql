-- The distinct batch cycles with their vector lengths and whether their cell is excluded.
WITH measured AS (
    SELECT DISTINCT *,
           [coalesce(n, 0) FOR n IN [len(t_min), len(voltage_v), len(current_a),
                                     len(temperature_c), len(qc_ah), len(qd_ah)]] AS lengths
    FROM batch_cycles
)
SELECT *, list_min(lengths)::INT AS shortest, list_max(lengths)::INT AS longest,
       (batch = '2017-05-12' AND cell_index IN (8, 10, 12, 13, 22))
           OR (batch = '2017-06-30' AND cell_index IN (7, 8, 9, 15, 16))
           OR (batch = '2018-04-12' AND cell_index IN (2, 23, 32, 37, 42, 43)) AS is_excluded
FROM measured
