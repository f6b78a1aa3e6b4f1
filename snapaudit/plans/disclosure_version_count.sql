-- Dates present, distinct contents (sorted lists of row tuples) and the latest date the content changed.
WITH RECURSIVE {archive_gate},
c AS (SELECT s.APINumber, s.UploadKey, s.snapshot_date, list_sort(list(x)) AS content
      FROM snapshot_lines s CROSS JOIN LATERAL (SELECT s.* EXCLUDE (snapshot_date, raw_filename)) x
      WHERE s.snapshot_date IN (SELECT snapshot_date FROM published)
        AND s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL
      GROUP BY s.APINumber, s.UploadKey, s.snapshot_date),
m AS (SELECT *, lag(content) OVER (PARTITION BY APINumber, UploadKey ORDER BY snapshot_date) AS prev FROM c)
SELECT APINumber, UploadKey, count(*) AS n_dates, count(DISTINCT content) AS n_versions,
       max(CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM content THEN snapshot_date END) AS last_change
FROM m GROUP BY APINumber, UploadKey
