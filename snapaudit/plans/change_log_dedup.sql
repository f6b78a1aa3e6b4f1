-- Distinct records of the cumulative change log.
SELECT DISTINCT APINumber, UploadKey, new_date, type_of_diff, fields_changed, OperatorName, orig_date
FROM change_history
