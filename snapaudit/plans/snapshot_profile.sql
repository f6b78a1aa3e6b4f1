-- Rows, distinct rows, wells, disclosures, files and rows lacking keys or a registry number per snapshot.
WITH d AS (SELECT snapshot_date, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM snapshot_lines) GROUP BY snapshot_date)
SELECT s.snapshot_date, count(*) AS n_rows, any_value(d.n_distinct) AS n_distinct,
       count(DISTINCT APINumber) AS n_wells,
       count(DISTINCT CASE WHEN APINumber IS NOT NULL AND UploadKey IS NOT NULL
                           THEN (APINumber, UploadKey) END) AS n_disclosures,
       count(DISTINCT raw_filename) AS n_files,
       count(*) FILTER (WHERE APINumber IS NULL OR UploadKey IS NULL) AS n_null_key,
       count(*) FILTER (WHERE CASNumber IS NULL OR trim(CASNumber, ' ') = '') AS n_blank_cas
FROM snapshot_lines s JOIN d ON d.snapshot_date = s.snapshot_date
GROUP BY s.snapshot_date
