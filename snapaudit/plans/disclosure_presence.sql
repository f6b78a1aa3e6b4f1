-- Each disclosure of two snapshots labelled old only, new only or both.
WITH o AS (SELECT DISTINCT APINumber, UploadKey FROM snapshot_lines
           WHERE snapshot_date = DATE '{old_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
n AS (SELECT DISTINCT APINumber, UploadKey FROM snapshot_lines
      WHERE snapshot_date = DATE '{new_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL)
SELECT coalesce(o.APINumber, n.APINumber) AS APINumber, coalesce(o.UploadKey, n.UploadKey) AS UploadKey,
       CASE WHEN o.APINumber IS NOT NULL AND n.APINumber IS NOT NULL THEN 'both'
            WHEN o.APINumber IS NOT NULL THEN 'old_only' ELSE 'new_only' END AS side
FROM o FULL OUTER JOIN n ON o.APINumber = n.APINumber AND o.UploadKey = n.UploadKey
