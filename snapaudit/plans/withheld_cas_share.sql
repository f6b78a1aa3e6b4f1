-- Lines per snapshot and operator, and those whose registry number is null, blank or a withheld word.
SELECT snapshot_date, OperatorName, count(*) AS n_lines,
       count(*) FILTER (WHERE CASNumber IS NULL
                           OR lower(trim(CASNumber)) IN ('', 'proprietary', 'cbi', 'na', 'n/a', 'confidential',
                                                         'trade secret', 'withheld')) AS n_withheld,
       CAST(n_withheld AS DOUBLE) / n_lines AS share
FROM snapshot_lines GROUP BY snapshot_date, OperatorName
