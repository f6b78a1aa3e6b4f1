-- Removal records plus one record per well whose shared disclosures gained or lost a distinct tuple.
WITH {pair_changes},
gone AS (SELECT APINumber, UploadKey FROM stats WHERE has_old AND NOT has_new),
old_rows AS (SELECT t.* FROM tuples t JOIN gone USING (APINumber, UploadKey) WHERE t.n_old > 0),
op AS (SELECT APINumber, UploadKey, OperatorName,
              row_number() OVER (PARTITION BY APINumber, UploadKey
                                 ORDER BY IngredientKey ASC NULLS FIRST, OperatorName) AS rn
       FROM old_rows WHERE OperatorName IS NOT NULL),
je AS (SELECT APINumber, UploadKey, JobEndDate,
              row_number() OVER (PARTITION BY APINumber, UploadKey
                                 ORDER BY IngredientKey ASC NULLS FIRST, JobEndDate) AS rn
       FROM old_rows WHERE JobEndDate IS NOT NULL),
removed AS (SELECT g.APINumber, g.UploadKey, '{label}' AS new_date, 'disclosure removed' AS type_of_diff,
                   '' AS fields_changed, op.OperatorName, je.JobEndDate AS orig_date
            FROM gone g
            LEFT JOIN op ON op.APINumber = g.APINumber AND op.UploadKey = g.UploadKey AND op.rn = 1
            LEFT JOIN je ON je.APINumber = g.APINumber AND je.UploadKey = g.UploadKey AND je.rn = 1)
SELECT * FROM removed
UNION ALL
SELECT * FROM wells
