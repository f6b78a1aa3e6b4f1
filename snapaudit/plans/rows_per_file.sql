-- Row count of every source file of every snapshot.
SELECT snapshot_date, raw_filename, count(*) AS n_rows
FROM snapshot_lines WHERE raw_filename IS NOT NULL
GROUP BY snapshot_date, raw_filename
