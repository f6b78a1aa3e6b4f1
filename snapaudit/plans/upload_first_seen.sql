-- Per upload: first published date, its rows on that date and the least well number among them.
WITH RECURSIVE {archive_gate},
r AS (SELECT s.UploadKey, s.snapshot_date, s.APINumber
      FROM snapshot_lines s JOIN published USING (snapshot_date) WHERE s.UploadKey IS NOT NULL),
f AS (SELECT UploadKey, min(snapshot_date) AS first_seen FROM r GROUP BY UploadKey)
SELECT f.UploadKey, f.first_seen, count(*) AS n_lines, min(r.APINumber) AS first_api
FROM f JOIN r ON r.UploadKey = f.UploadKey AND r.snapshot_date = f.first_seen
GROUP BY f.UploadKey, f.first_seen
