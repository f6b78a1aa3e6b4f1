-- Rows of both snapshots in disclosures present in both, without the source file.
WITH o AS (SELECT DISTINCT APINumber, UploadKey FROM snapshot_lines
           WHERE snapshot_date = DATE '{old_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
n AS (SELECT DISTINCT APINumber, UploadKey FROM snapshot_lines
      WHERE snapshot_date = DATE '{new_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
sk AS (SELECT * FROM o INTERSECT SELECT * FROM n)
SELECT s.* EXCLUDE (raw_filename) FROM snapshot_lines s
JOIN sk ON sk.APINumber = s.APINumber AND sk.UploadKey = s.UploadKey
WHERE s.snapshot_date IN (DATE '{old_date}', DATE '{new_date}')
