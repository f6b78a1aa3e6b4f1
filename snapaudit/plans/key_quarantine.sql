-- Rows missing a key part, and rows whose line key is used by more than one disclosure on their date.
WITH owners AS (SELECT DISTINCT snapshot_date, IngredientKey, APINumber, UploadKey FROM snapshot_lines
                WHERE APINumber IS NOT NULL AND UploadKey IS NOT NULL
                  AND IngredientKey IS NOT NULL AND IngredientKey <> ''),
reused AS (SELECT snapshot_date, IngredientKey FROM owners GROUP BY snapshot_date, IngredientKey HAVING count(*) > 1)
SELECT s.snapshot_date, s.raw_filename, s.APINumber, s.UploadKey, s.IngredientKey,
       CASE WHEN s.APINumber IS NULL OR s.UploadKey IS NULL THEN 'null_key' ELSE 'shared_line_key' END AS reason
FROM snapshot_lines s
LEFT JOIN reused r ON r.snapshot_date = s.snapshot_date AND r.IngredientKey = s.IngredientKey
WHERE s.APINumber IS NULL OR s.UploadKey IS NULL OR r.IngredientKey IS NOT NULL
