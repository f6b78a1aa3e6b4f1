-- Per paired or lone line, the sorted compared columns (line key aside) whose values differ; all for lone lines.
WITH {pair_changes},
{line_pairs},
marked AS (SELECT APINumber, UploadKey, IngredientKey, side,
                  list_sort(CASE WHEN side = 'both'
                                 THEN list_filter(map_keys(old_row), lambda k: k <> 'IngredientKey'
                                          AND map_extract_value(old_row, k) IS DISTINCT FROM map_extract_value(new_row, k))
                                 ELSE list_filter(map_keys(coalesce(old_row, new_row)), lambda k: k <> 'IngredientKey')
                            END) AS mismatched
           FROM line_pairs)
SELECT DISTINCT * FROM marked WHERE len(mismatched) > 0
