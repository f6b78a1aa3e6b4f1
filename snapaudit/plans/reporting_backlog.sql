-- Latest weekly report, unreported uploads and uploads just added after a ledger update.
WITH added AS (
  SELECT DISTINCT c.UploadKey FROM chem_records c
  WHERE c.UploadKey IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM upload_dates u WHERE u.UploadKey = c.UploadKey))
SELECT (SELECT max(weekly_report) FROM upload_dates) AS last_report,
       (SELECT count(*) FROM upload_dates WHERE weekly_report IS NULL) + (SELECT count(*) FROM added)
         AS not_reported,
       (SELECT count(*) FROM added) AS just_added
