-- (date, disclosure, header field) with more than one distinct value on the disclosure's rows; null is a value.
WITH cells AS (
  SELECT snapshot_date, APINumber, UploadKey, f.field, f.value
  FROM snapshot_lines,
       LATERAL (SELECT unnest([
         {{'field': 'Latitude', 'value': Latitude}}, {{'field': 'Longitude', 'value': Longitude}},
         {{'field': 'TotalBaseWaterVolume', 'value': TotalBaseWaterVolume}},
         {{'field': 'TotalBaseNonWaterVolume', 'value': TotalBaseNonWaterVolume}},
         {{'field': 'CountyName', 'value': CountyName}}, {{'field': 'CountyNumber', 'value': CountyNumber}},
         {{'field': 'FederalWell', 'value': FederalWell}}, {{'field': 'IndianWell', 'value': IndianWell}},
         {{'field': 'JobEndDate', 'value': JobEndDate}}, {{'field': 'JobStartDate', 'value': JobStartDate}},
         {{'field': 'OperatorName', 'value': OperatorName}}, {{'field': 'StateName', 'value': StateName}},
         {{'field': 'StateNumber', 'value': StateNumber}}, {{'field': 'TVD', 'value': TVD}},
         {{'field': 'WellName', 'value': WellName}}]) AS f)
  WHERE APINumber IS NOT NULL AND UploadKey IS NOT NULL)
SELECT snapshot_date, APINumber, UploadKey, field,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM cells GROUP BY snapshot_date, APINumber, UploadKey, field
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
