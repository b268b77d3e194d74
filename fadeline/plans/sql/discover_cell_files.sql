WITH pieces AS (
    SELECT *, string_split(file_path, '/') AS piece FROM source_files
), stems AS (
    SELECT *,
           if(len(piece) > 1 AND piece[1] IN ('control', 'clock', 'status', 'operation', 'batch'),
              piece[1], NULL) AS dataset,
           regexp_replace(piece[-1], '(?s)^(.+)\.[^.]+$', '\1') AS stem
    FROM pieces
), named AS (
    SELECT *,
           CASE WHEN dataset = 'status' THEN 'all'
                WHEN dataset <> 'batch' THEN piece[-2]
                WHEN dataset IS NULL THEN NULL
                WHEN contains(piece[-1], '2017-05-12') THEN '2017-05-12'
                WHEN contains(piece[-1], '2017-06-30') THEN '2017-06-30'
                WHEN contains(piece[-1], '2018-04-12') THEN '2018-04-12'
                ELSE stem END AS batch,
           if(dataset <> 'batch', stem, NULL) AS cell_name,
           dataset IS NOT NULL
               AND len(piece) = if(dataset IN ('status', 'batch'), 2, 3)
               AND (dataset NOT IN ('operation', 'batch') OR suffix(file_path, '.mat')) AS candidate
    FROM stems
)
SELECT file_id, dataset, batch, cell_name,
       candidate AND row_number() OVER (PARTITION BY dataset, batch, cell_name, candidate
                                        ORDER BY modified_at DESC, file_id DESC) = 1 AS selected
FROM named
