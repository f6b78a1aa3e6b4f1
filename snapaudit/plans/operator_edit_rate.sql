-- Per operator of the old snapshot: shared disclosures, those whose rows differ as multisets, and removals.
WITH c AS (SELECT s.snapshot_date AS d, s.APINumber, s.UploadKey, list_sort(list(x)) AS content
           FROM snapshot_lines s CROSS JOIN LATERAL (SELECT s.* EXCLUDE (snapshot_date, raw_filename)) x
           WHERE s.snapshot_date IN (DATE '{old_date}', DATE '{new_date}')
             AND s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL
           GROUP BY s.snapshot_date, s.APINumber, s.UploadKey),
oc AS (SELECT * FROM c WHERE d = DATE '{old_date}'),
nc AS (SELECT * FROM c WHERE d = DATE '{new_date}'),
op AS (SELECT APINumber, UploadKey, OperatorName,
              row_number() OVER (PARTITION BY APINumber, UploadKey
                                 ORDER BY IngredientKey ASC NULLS FIRST, OperatorName) AS rn
       FROM snapshot_lines
       WHERE snapshot_date = DATE '{old_date}' AND APINumber IS NOT NULL AND UploadKey IS NOT NULL
         AND OperatorName IS NOT NULL),
per AS (SELECT op.OperatorName, nc.content IS NOT NULL AS shared,
               nc.content IS NOT NULL AND oc.content IS DISTINCT FROM nc.content AS differs
        FROM oc
        LEFT JOIN nc ON nc.APINumber = oc.APINumber AND nc.UploadKey = oc.UploadKey
        LEFT JOIN op ON op.APINumber = oc.APINumber AND op.UploadKey = oc.UploadKey AND op.rn = 1)
SELECT OperatorName, count(*) FILTER (WHERE shared) AS n_shared, count(*) FILTER (WHERE differs) AS n_differing,
       CASE WHEN count(*) FILTER (WHERE shared) > 0
            THEN CAST(count(*) FILTER (WHERE differs) AS DOUBLE) / count(*) FILTER (WHERE shared) END AS share,
       count(*) FILTER (WHERE NOT shared) AS n_removed
FROM per GROUP BY OperatorName
