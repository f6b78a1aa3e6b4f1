-- Uploads whose curated count differs from the count stored when first seen.
WITH now AS (SELECT UploadKey, count(bgCAS) AS n FROM chem_records
             WHERE UploadKey IS NOT NULL GROUP BY UploadKey)
SELECT u.UploadKey, u.date_added, u.num_records AS ledger_count, now.n AS current_count
FROM upload_dates u JOIN now ON now.UploadKey = u.UploadKey
WHERE u.num_records <> now.n
