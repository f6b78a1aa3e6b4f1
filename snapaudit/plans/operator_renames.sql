-- Disclosures whose first-line operator differs between consecutive accepted dates, per (date, old, new).
WITH RECURSIVE {archive_gate},
acc AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS p FROM gate WHERE status = 'accepted'),
k AS (SELECT s.APINumber, s.UploadKey, s.IngredientKey, s.OperatorName, a.snapshot_date, a.p
      FROM snapshot_lines s JOIN acc a USING (snapshot_date)
      WHERE s.APINumber IS NOT NULL AND s.UploadKey IS NOT NULL),
present AS (SELECT DISTINCT APINumber, UploadKey, snapshot_date, p FROM k),
first_op AS (SELECT APINumber, UploadKey, p, OperatorName,
                    row_number() OVER (PARTITION BY APINumber, UploadKey, p
                                       ORDER BY IngredientKey ASC NULLS FIRST, OperatorName) AS rn
             FROM k WHERE OperatorName IS NOT NULL),
named AS (SELECT x.APINumber, x.UploadKey, x.snapshot_date, x.p, f.OperatorName AS op
          FROM present x LEFT JOIN first_op f
            ON f.APINumber = x.APINumber AND f.UploadKey = x.UploadKey AND f.p = x.p AND f.rn = 1)
SELECT n.snapshot_date, o.op AS old_operator, n.op AS new_operator, count(*) AS n_disclosures,
       count(DISTINCT n.APINumber) AS n_wells
FROM named n JOIN named o ON o.APINumber = n.APINumber AND o.UploadKey = n.UploadKey AND o.p = n.p - 1
WHERE o.op IS DISTINCT FROM n.op
GROUP BY n.snapshot_date, o.op, n.op
