-- Every file present or on record, labelled new / changed / removed / same.
WITH last AS (SELECT db_file, arg_max(db_timestamp, (trained_time, run_id)) AS recorded_at,
                     arg_max(run_id, (trained_time, run_id)) AS last_run_id
              FROM manifest_history GROUP BY db_file),
latest AS (SELECT db_file FROM source_files ORDER BY (folder = 'prediction') DESC, mtime DESC, db_file LIMIT 1),
j AS (SELECT coalesce(s.db_file, l.db_file) AS db_file, s.db_file IS NOT NULL AS present, s.folder, s.mtime,
             l.recorded_at, l.last_run_id, l.db_file IS NOT NULL AS recorded
      FROM source_files s FULL OUTER JOIN last l ON s.db_file = l.db_file)
SELECT db_file,
  CASE WHEN NOT present THEN 'removed' WHEN NOT recorded THEN 'new'
       WHEN mtime IS DISTINCT FROM recorded_at THEN 'changed' ELSE 'same' END AS status,
  folder, mtime, recorded_at, last_run_id, db_file IN (SELECT db_file FROM latest) AS is_latest
FROM j
