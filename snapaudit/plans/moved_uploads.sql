-- Uploads whose set of well numbers differs between consecutive published dates.
WITH RECURSIVE {archive_gate},
w AS (SELECT s.UploadKey, p.p, s.snapshot_date, list_sort(list(DISTINCT s.APINumber)) AS wells
      FROM snapshot_lines s JOIN published p USING (snapshot_date)
      WHERE s.UploadKey IS NOT NULL AND s.APINumber IS NOT NULL
      GROUP BY s.UploadKey, p.p, s.snapshot_date)
SELECT n.UploadKey, n.snapshot_date, o.wells AS old_wells, n.wells AS new_wells
FROM w n JOIN w o ON o.UploadKey = n.UploadKey AND o.p = n.p - 1
WHERE o.wells <> n.wells
