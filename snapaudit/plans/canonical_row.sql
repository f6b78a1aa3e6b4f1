-- Length-prefixed text of each row of one snapshot, columns in code-point order of their names.
SELECT APINumber, UploadKey, IngredientKey,
       coalesce(length(APINumber)::VARCHAR || ':' || APINumber, '-') ||
       coalesce(length(CASNumber)::VARCHAR || ':' || CASNumber, '-') ||
       coalesce(length(CountyName)::VARCHAR || ':' || CountyName, '-') ||
       coalesce(length(CountyNumber)::VARCHAR || ':' || CountyNumber, '-') ||
       coalesce(length(FederalWell)::VARCHAR || ':' || FederalWell, '-') ||
       coalesce(length(IndianWell)::VARCHAR || ':' || IndianWell, '-') ||
       coalesce(length(IngredientComment)::VARCHAR || ':' || IngredientComment, '-') ||
       coalesce(length(IngredientKey)::VARCHAR || ':' || IngredientKey, '-') ||
       coalesce(length(IngredientName)::VARCHAR || ':' || IngredientName, '-') ||
       coalesce(length(JobEndDate)::VARCHAR || ':' || JobEndDate, '-') ||
       coalesce(length(JobStartDate)::VARCHAR || ':' || JobStartDate, '-') ||
       coalesce(length(Latitude)::VARCHAR || ':' || Latitude, '-') ||
       coalesce(length(Longitude)::VARCHAR || ':' || Longitude, '-') ||
       coalesce(length(MassIngredient)::VARCHAR || ':' || MassIngredient, '-') ||
       coalesce(length(OperatorName)::VARCHAR || ':' || OperatorName, '-') ||
       coalesce(length(PercentHFJob)::VARCHAR || ':' || PercentHFJob, '-') ||
       coalesce(length(PercentHighAdditive)::VARCHAR || ':' || PercentHighAdditive, '-') ||
       coalesce(length(Purpose)::VARCHAR || ':' || Purpose, '-') ||
       coalesce(length(StateName)::VARCHAR || ':' || StateName, '-') ||
       coalesce(length(StateNumber)::VARCHAR || ':' || StateNumber, '-') ||
       coalesce(length(Supplier)::VARCHAR || ':' || Supplier, '-') ||
       coalesce(length(TVD)::VARCHAR || ':' || TVD, '-') ||
       coalesce(length(TotalBaseNonWaterVolume)::VARCHAR || ':' || TotalBaseNonWaterVolume, '-') ||
       coalesce(length(TotalBaseWaterVolume)::VARCHAR || ':' || TotalBaseWaterVolume, '-') ||
       coalesce(length(TradeName)::VARCHAR || ':' || TradeName, '-') ||
       coalesce(length(UploadKey)::VARCHAR || ':' || UploadKey, '-') ||
       coalesce(length(WellName)::VARCHAR || ':' || WellName, '-') ||
       coalesce(length(raw_filename)::VARCHAR || ':' || raw_filename, '-') AS row_text
FROM snapshot_lines WHERE snapshot_date = DATE '{new_date}'
