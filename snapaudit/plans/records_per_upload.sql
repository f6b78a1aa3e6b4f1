-- Curated records with a registry number per upload.
SELECT UploadKey, count(bgCAS) AS num_records FROM chem_records
WHERE UploadKey IS NOT NULL GROUP BY UploadKey
