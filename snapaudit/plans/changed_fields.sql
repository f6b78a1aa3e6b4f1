-- Sorted changed column names per affected well.
WITH {pair_changes}
SELECT a.APINumber, coalesce(f.fields, []) AS fields FROM affected a LEFT JOIN fields f USING (APINumber)
