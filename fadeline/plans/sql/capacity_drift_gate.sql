-- uses: control_cycles
WITH RECURSIVE visits AS MATERIALIZED (
    SELECT file_id, cycle_number, capacity,
           row_number() OVER (PARTITION BY file_id ORDER BY cycle_number) AS visit
    FROM control_cycles
    WHERE rule = 'drift' AND capacity IS NOT NULL
), trace AS (
    SELECT *, capacity AS anchor, 1::BIGINT AS k, capacity BETWEEN 1.65 AND 2.51 AS accepted
    FROM visits
    WHERE visit = 1
    UNION ALL
    SELECT *, capacity BETWEEN 1.65 AND 2.51 AND abs(capacity - anchor) <= k * 0.01::DOUBLE
    FROM (
        SELECT visits.*,
               if(trace.accepted, trace.capacity, trace.anchor) AS anchor,
               if(trace.accepted, 1, trace.k + 1) AS k
        FROM trace JOIN visits ON visits.file_id = trace.file_id AND visits.visit = trace.visit + 1
    )
)
SELECT * EXCLUDE (visit) FROM trace
