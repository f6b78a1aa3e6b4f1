-- Tuples seen once in each snapshot, in different files, counted per (old file, new file).
WITH r AS (SELECT * EXCLUDE (snapshot_date, raw_filename), raw_filename,
                  snapshot_date = DATE '{old_date}' AS is_old
           FROM snapshot_lines WHERE snapshot_date IN (DATE '{old_date}', DATE '{new_date}')),
per_tuple AS (SELECT * EXCLUDE (raw_filename, is_old), count(*) FILTER (WHERE is_old) AS n_o, count(*) FILTER (WHERE NOT is_old) AS n_n,
                     min(raw_filename) FILTER (WHERE is_old) AS old_file,
                     min(raw_filename) FILTER (WHERE NOT is_old) AS new_file
              FROM r GROUP BY ALL)
SELECT old_file, new_file, count(*) AS n_rows FROM per_tuple
WHERE n_o = 1 AND n_n = 1 AND old_file IS DISTINCT FROM new_file
GROUP BY old_file, new_file
