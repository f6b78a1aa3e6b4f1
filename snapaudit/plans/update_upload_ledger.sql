-- Ledger rows for uploads never recorded before.
SELECT c.UploadKey, '{label}' AS date_added, count(c.bgCAS) AS num_records,
       CAST(NULL AS VARCHAR) AS weekly_report
FROM chem_records c
WHERE c.UploadKey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM upload_dates u WHERE u.UploadKey = c.UploadKey)
GROUP BY c.UploadKey
