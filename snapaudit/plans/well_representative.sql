-- The tuple naming each affected well's record: lowest by upload, line key, not in old, operator, job end.
WITH {pair_changes}
SELECT APINumber, UploadKey, IngredientKey, OperatorName, JobEndDate FROM rep WHERE rn = 1
