-- How often each field is named as silently changed, and over which labels.
WITH d AS (SELECT DISTINCT APINumber, UploadKey, new_date, type_of_diff, fields_changed, OperatorName, orig_date
           FROM change_history WHERE type_of_diff = 'changes within disclosure'),
named AS (SELECT DISTINCT d.*, f.field
          FROM d, unnest(string_split(coalesce(d.fields_changed, ''), '; ')) AS f(field)
          WHERE f.field <> '')
SELECT field, count(*) AS n_records, count(DISTINCT APINumber) AS n_wells,
       min(new_date) AS first_label, max(new_date) AS last_label
FROM named GROUP BY field
