-- Curated rows whose upload the ledger does not know, repeats kept.
SELECT c.* FROM chem_records c
WHERE c.UploadKey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM upload_dates u WHERE u.UploadKey = c.UploadKey)
