-- Distinct records, wells and uploads per run label and kind of change.
WITH d AS (SELECT DISTINCT APINumber, UploadKey, new_date, type_of_diff, fields_changed, OperatorName, orig_date
           FROM change_history)
SELECT new_date, type_of_diff, count(*) AS n_records, count(DISTINCT APINumber) AS n_wells,
       count(DISTINCT UploadKey) AS n_uploads
FROM d GROUP BY new_date, type_of_diff
