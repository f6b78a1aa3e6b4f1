-- field_diff rows: the lowest one per header field and disclosure, every one for other fields.
WITH {pair_changes},
{cell_diff},
diffs AS (SELECT *, field IN ('APINumber', 'UploadKey', 'Latitude', 'Longitude', 'TotalBaseWaterVolume',
                              'TotalBaseNonWaterVolume', 'CountyName', 'CountyNumber', 'FederalWell', 'IndianWell',
                              'JobEndDate', 'JobStartDate', 'OperatorName', 'StateName', 'StateNumber', 'TVD',
                              'WellName') AS is_header
          FROM (SELECT * FROM both_sides UNION SELECT * FROM lonely)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY APINumber, UploadKey, field
                                        ORDER BY IngredientKey ASC NULLS FIRST, old_value ASC NULLS FIRST,
                                                 new_value ASC NULLS FIRST) AS rn
           FROM diffs WHERE is_header)
SELECT * EXCLUDE (is_header), is_header FROM diffs WHERE NOT is_header
UNION ALL
SELECT * EXCLUDE (is_header, rn), is_header FROM ranked WHERE rn = 1
