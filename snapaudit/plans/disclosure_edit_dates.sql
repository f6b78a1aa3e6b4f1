-- Disclosures whose rows differ as multisets between consecutive published dates, with the changed fields.
WITH RECURSIVE {archive_gate},
pairs AS (SELECT o.snapshot_date AS old_date, n.snapshot_date AS new_date
          FROM published n JOIN published o ON o.p = n.p - 1),
tagged AS (SELECT pr.new_date AS pair, s.* EXCLUDE (snapshot_date, raw_filename), s.snapshot_date = pr.old_date AS is_old
           FROM snapshot_lines s JOIN pairs pr ON s.snapshot_date = pr.old_date OR s.snapshot_date = pr.new_date
           WHERE s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL),
tuples AS (SELECT * EXCLUDE (is_old), count(*) FILTER (WHERE is_old) AS n_old,
                  count(*) FILTER (WHERE NOT is_old) AS n_new
           FROM tagged GROUP BY ALL),
stats AS (SELECT pair, APINumber, UploadKey, bool_or(n_old > 0) AS has_old, bool_or(n_new > 0) AS has_new,
                 bool_or(n_old <> n_new) AS differs, sum(n_old) AS old_rows, sum(n_new) AS new_rows
          FROM tuples GROUP BY pair, APINumber, UploadKey),
edited AS (SELECT * FROM stats WHERE has_old AND has_new AND differs),
drilled AS (SELECT t.pair AS _p, t.APINumber AS _w, t.UploadKey AS _u, t.IngredientKey AS _k, t.n_old > 0 AS _o,
                   t.n_new > 0 AS _n, t.* EXCLUDE (pair, IngredientKey, n_old, n_new)
            FROM tuples t JOIN edited e USING (pair, APINumber, UploadKey)),
cells AS (SELECT * FROM drilled
          UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (_p, _w, _u, _k, _o, _n))))),
changed AS (SELECT _p, _w, _u, field FROM cells GROUP BY _p, _w, _u, _k, field
            HAVING NOT (bool_or(_o) AND bool_or(_n))
                OR count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1),
fields AS (SELECT _p, _w, _u, list_sort(list(DISTINCT field)) AS fields FROM changed GROUP BY _p, _w, _u)
SELECT e.APINumber, e.UploadKey, e.pair AS snapshot_date, coalesce(f.fields, []) AS fields, e.old_rows, e.new_rows
FROM edited e LEFT JOIN fields f ON f._p = e.pair AND f._w = e.APINumber AND f._u = e.UploadKey
