-- uses: timed_messages
WITH marked AS (
    SELECT *, measured_at >= lag(measured_at) OVER channel + INTERVAL 600 SECOND AS splits
    FROM timed_messages
    WINDOW channel AS (PARTITION BY channel_id ORDER BY measured_at)
), numbered AS (
    SELECT *, count(*) FILTER (splits) OVER channel AS session_no
    FROM marked
    WINDOW channel AS (PARTITION BY channel_id ORDER BY measured_at)
)
SELECT channel_id, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS n_samples
FROM numbered
GROUP BY channel_id, session_no
