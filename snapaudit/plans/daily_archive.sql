-- The latest download of each UTC day (ties to the higher id), whatever it holds.
WITH d AS (SELECT DISTINCT * FROM downloads),
r AS (SELECT *, CAST(downloaded_at AS DATE) AS archive_day,
             row_number() OVER (PARTITION BY CAST(downloaded_at AS DATE)
                                ORDER BY downloaded_at DESC, download_id DESC) AS rn
      FROM d)
SELECT archive_day, archive_name, download_id, n_bytes, sha256 FROM r WHERE rn = 1
