-- First and last published date, dates present, gaps and presence at the latest published date.
WITH RECURSIVE {archive_gate},
seen AS (SELECT DISTINCT s.APINumber, s.UploadKey, s.snapshot_date, p.p
         FROM snapshot_lines s JOIN published p USING (snapshot_date)
         WHERE s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL)
SELECT APINumber, UploadKey, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS n_dates, max(p) - min(p) + 1 > count(*) AS has_gap,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM published) AS at_latest
FROM seen GROUP BY APINumber, UploadKey
