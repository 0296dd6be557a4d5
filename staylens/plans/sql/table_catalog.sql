-- Tables of every source file and the files that cannot be merged.
WITH f AS (SELECT db_file, folder, mtime, table_names, len(table_names) AS n FROM source_files),
e AS (SELECT db_file, folder, mtime, n, unnest(table_names) AS table_name,
             unnest(generate_series(1, n)) AS position FROM f WHERE n > 0)
SELECT db_file, folder, mtime, table_name, CAST(position AS INTEGER) AS position,
       table_name IN ('bookings', 'reviews') AS has_join_key,
       CASE WHEN table_name NOT IN ('bookings', 'reviews') AND n > 1 THEN 'missing join key' END AS issue FROM e
UNION ALL
SELECT db_file, folder, mtime, NULL, NULL, NULL, 'no tables' FROM f WHERE n = 0
