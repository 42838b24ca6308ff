WITH r AS (
  SELECT trim(region) AS region FROM generation_hourly WHERE region IS NOT NULL AND trim(region) <> ''),
s AS (
  SELECT region,
         regexp_replace(regexp_replace(regexp_replace(region, '[\\/:*?"<>|]', '_', 'g'), '\s+', '', 'g'), '_+', '_', 'g') AS safe_name
  FROM r)
SELECT safe_name, array_to_string(list_sort(list(DISTINCT region)), ',') AS regions, count(*) AS rows
FROM s GROUP BY safe_name
