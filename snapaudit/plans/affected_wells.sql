-- Wells with a one-sided row in a shared disclosure, with their shared uploads.
WITH o AS (SELECT * FROM snapshot_lines
           WHERE snapshot_date = DATE '{old_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
n AS (SELECT * FROM snapshot_lines
      WHERE snapshot_date = DATE '{new_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL),
sk AS (SELECT DISTINCT APINumber, UploadKey FROM o INTERSECT SELECT DISTINCT APINumber, UploadKey FROM n),
tagged AS (SELECT *, 1 AS is_old FROM o WHERE (APINumber, UploadKey) IN (SELECT (APINumber, UploadKey) FROM sk)
           UNION ALL
           SELECT *, 0 AS is_old FROM n WHERE (APINumber, UploadKey) IN (SELECT (APINumber, UploadKey) FROM sk)),
tuples AS (SELECT APINumber, UploadKey, IngredientKey, JobStartDate, JobEndDate, OperatorName, WellName, StateNumber, StateName, CountyNumber, CountyName, Latitude, Longitude, TVD, TotalBaseWaterVolume, TotalBaseNonWaterVolume, FederalWell, IndianWell, Purpose, TradeName, Supplier, IngredientName, CASNumber, PercentHighAdditive, PercentHFJob, MassIngredient, IngredientComment,
                  count(*) FILTER (WHERE is_old = 1) AS n_old, count(*) FILTER (WHERE is_old = 0) AS n_new
           FROM tagged GROUP BY ALL)
SELECT APINumber, list_sort(list(DISTINCT UploadKey)) AS shared_uploads
FROM tuples GROUP BY APINumber HAVING bool_or(n_old = 0 OR n_new = 0)
