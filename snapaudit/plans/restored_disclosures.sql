-- Disclosures absent at the published date before one where they are present, after an earlier presence.
WITH RECURSIVE {archive_gate},
seen AS (SELECT DISTINCT s.APINumber, s.UploadKey, p.p
         FROM snapshot_lines s JOIN published p USING (snapshot_date)
         WHERE s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL),
lagged AS (SELECT *, lag(p) OVER (PARTITION BY APINumber, UploadKey ORDER BY p) AS prev FROM seen)
SELECT l.APINumber, l.UploadKey, r.snapshot_date AS removed_on, c.snapshot_date AS restored_on
FROM lagged l JOIN published r ON r.p = l.prev + 1 JOIN published c ON c.p = l.p
WHERE l.prev IS NOT NULL AND l.prev < l.p - 1
