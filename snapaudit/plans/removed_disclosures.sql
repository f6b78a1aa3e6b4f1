-- One record per disclosure of the old snapshot that the new one lacks.
WITH o AS (SELECT * FROM snapshot_lines
           WHERE snapshot_date = DATE '{old_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
n AS (SELECT DISTINCT APINumber, UploadKey FROM snapshot_lines
      WHERE snapshot_date = DATE '{new_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
gone AS (SELECT DISTINCT APINumber, UploadKey FROM o
         WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.APINumber = o.APINumber AND n.UploadKey = o.UploadKey)),
op AS (SELECT APINumber, UploadKey, OperatorName,
              row_number() OVER (PARTITION BY APINumber, UploadKey
                                 ORDER BY IngredientKey ASC NULLS FIRST, OperatorName) AS rn
       FROM o WHERE OperatorName IS NOT NULL),
je AS (SELECT APINumber, UploadKey, JobEndDate,
              row_number() OVER (PARTITION BY APINumber, UploadKey
                                 ORDER BY IngredientKey ASC NULLS FIRST, JobEndDate) AS rn
       FROM o WHERE JobEndDate IS NOT NULL)
SELECT g.APINumber, g.UploadKey, '{label}' AS new_date, 'disclosure removed' AS type_of_diff,
       '' AS fields_changed, op.OperatorName, je.JobEndDate AS orig_date
FROM gone g
LEFT JOIN op ON op.APINumber = g.APINumber AND op.UploadKey = g.UploadKey AND op.rn = 1
LEFT JOIN je ON je.APINumber = g.APINumber AND je.UploadKey = g.UploadKey AND je.rn = 1
