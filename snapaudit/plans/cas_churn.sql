-- Registry numbers whose line count differs between two snapshots.
SELECT CASNumber,
       count(*) FILTER (WHERE snapshot_date = DATE '{old_date}') AS old_lines,
       count(*) FILTER (WHERE snapshot_date = DATE '{new_date}') AS new_lines
FROM snapshot_lines
WHERE snapshot_date IN (DATE '{old_date}', DATE '{new_date}')
GROUP BY CASNumber
HAVING count(*) FILTER (WHERE snapshot_date = DATE '{old_date}')
    <> count(*) FILTER (WHERE snapshot_date = DATE '{new_date}')
