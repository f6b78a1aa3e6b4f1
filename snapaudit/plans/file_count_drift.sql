-- Files of the new snapshot whose row count changed, or that the old one lacked.
WITH o AS (SELECT raw_filename, count(*) AS c FROM snapshot_lines
           WHERE snapshot_date = DATE '{old_date}' AND raw_filename IS NOT NULL GROUP BY raw_filename),
n AS (SELECT raw_filename, count(*) AS c FROM snapshot_lines
      WHERE snapshot_date = DATE '{new_date}' AND raw_filename IS NOT NULL GROUP BY raw_filename)
SELECT n.raw_filename, o.c AS old_count, n.c AS new_count
FROM n LEFT JOIN o ON o.raw_filename = n.raw_filename
WHERE o.c IS DISTINCT FROM n.c
