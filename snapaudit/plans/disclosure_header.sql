-- Operator and job end date per disclosure, each from its lowest-line-key row that has one.
WITH o AS (SELECT * FROM snapshot_lines
           WHERE snapshot_date = DATE '{old_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
k AS (SELECT DISTINCT APINumber, UploadKey FROM o),
op AS (SELECT APINumber, UploadKey, OperatorName, row_number() OVER (
         PARTITION BY APINumber, UploadKey ORDER BY IngredientKey ASC NULLS FIRST, OperatorName) AS rn
       FROM o WHERE OperatorName IS NOT NULL),
je AS (SELECT APINumber, UploadKey, JobEndDate, row_number() OVER (
         PARTITION BY APINumber, UploadKey ORDER BY IngredientKey ASC NULLS FIRST, JobEndDate) AS rn
       FROM o WHERE JobEndDate IS NOT NULL)
SELECT k.APINumber, k.UploadKey, op.OperatorName, je.JobEndDate
FROM k
LEFT JOIN op ON op.APINumber = k.APINumber AND op.UploadKey = k.UploadKey AND op.rn = 1
LEFT JOIN je ON je.APINumber = k.APINumber AND je.UploadKey = k.UploadKey AND je.rn = 1
