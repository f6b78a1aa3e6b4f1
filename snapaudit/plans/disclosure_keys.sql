-- Distinct complete disclosure keys of one snapshot.
SELECT DISTINCT APINumber, UploadKey FROM snapshot_lines
WHERE snapshot_date = DATE '{new_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL
