-- Downloads in time order: rejected for shrinking, unchanged, or accepted; archived on UTC Saturdays.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM downloads),
ordered AS (SELECT *, row_number() OVER (ORDER BY downloaded_at, download_id) AS i FROM d),
walk(i, download_id, status, previous, acc_id, acc_size, acc_sha) AS (
  SELECT i, download_id, 'accepted', CAST(NULL AS BIGINT), download_id, n_bytes, sha256 FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.i, o.download_id, s.status,
         CASE WHEN s.status = 'accepted' THEN w.acc_id END,
         CASE WHEN s.status = 'accepted' THEN o.download_id ELSE w.acc_id END,
         CASE WHEN s.status = 'accepted' THEN o.n_bytes ELSE w.acc_size END,
         CASE WHEN s.status = 'accepted' THEN o.sha256 ELSE w.acc_sha END
  FROM walk w JOIN ordered o ON o.i = w.i + 1,
       LATERAL (SELECT CASE WHEN o.n_bytes < w.acc_size THEN 'rejected'
                            WHEN o.sha256 = w.acc_sha THEN 'unchanged'
                            ELSE 'accepted' END AS status) s)
SELECT w.download_id, w.status, w.previous,
       w.status <> 'rejected' AND dayofweek(CAST(o.downloaded_at AS DATE)) = 6 AS archived
FROM walk w JOIN ordered o USING (i)
