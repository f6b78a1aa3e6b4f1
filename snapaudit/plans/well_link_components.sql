-- Wells linked through an upload published under each of them, closed transitively; least well names the group.
WITH RECURSIVE {archive_gate},
e AS (SELECT DISTINCT s.APINumber AS w, s.UploadKey AS u
      FROM snapshot_lines s JOIN published USING (snapshot_date)
      WHERE s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL),
link AS (SELECT DISTINCT a.w AS a, b.w AS b FROM e a JOIN e b ON a.u = b.u),
reach(a, b) AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
SELECT a AS APINumber, min(b) AS component, count(*) AS n_wells FROM reach GROUP BY a HAVING count(*) > 1
