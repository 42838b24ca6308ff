WITH typed AS (
  SELECT regexp_replace(region, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') AS region,
         CAST(substr(regexp_extract(file_name, '(\d{8})', 1), 1, 4) AS INTEGER) AS year,
         TRY_CAST(regexp_replace(trim(total_area), '[,\s]', '', 'g') AS DOUBLE) AS total_area,
         TRY_CAST(regexp_replace(trim(paddy_area), '[,\s]', '', 'g') AS DOUBLE) AS paddy, TRY_CAST(regexp_replace(trim(field_area), '[,\s]', '', 'g') AS DOUBLE) AS field, TRY_CAST(regexp_replace(trim(orchard_area), '[,\s]', '', 'g') AS DOUBLE) AS orchard, TRY_CAST(regexp_replace(trim(pasture_area), '[,\s]', '', 'g') AS DOUBLE) AS pasture, TRY_CAST(regexp_replace(trim(forest_area), '[,\s]', '', 'g') AS DOUBLE) AS forest, TRY_CAST(regexp_replace(trim(mineral_spring_area), '[,\s]', '', 'g') AS DOUBLE) AS mineral_spring, TRY_CAST(regexp_replace(trim(salt_farm_area), '[,\s]', '', 'g') AS DOUBLE) AS salt_farm, TRY_CAST(regexp_replace(trim(site_area), '[,\s]', '', 'g') AS DOUBLE) AS site, TRY_CAST(regexp_replace(trim(factory_area), '[,\s]', '', 'g') AS DOUBLE) AS factory, TRY_CAST(regexp_replace(trim(school_area), '[,\s]', '', 'g') AS DOUBLE) AS school, TRY_CAST(regexp_replace(trim(parking_area), '[,\s]', '', 'g') AS DOUBLE) AS parking, TRY_CAST(regexp_replace(trim(gas_station_area), '[,\s]', '', 'g') AS DOUBLE) AS gas_station, TRY_CAST(regexp_replace(trim(warehouse_area), '[,\s]', '', 'g') AS DOUBLE) AS warehouse, TRY_CAST(regexp_replace(trim(road_area), '[,\s]', '', 'g') AS DOUBLE) AS road, TRY_CAST(regexp_replace(trim(railway_area), '[,\s]', '', 'g') AS DOUBLE) AS railway, TRY_CAST(regexp_replace(trim(river_area), '[,\s]', '', 'g') AS DOUBLE) AS river, TRY_CAST(regexp_replace(trim(embankment_area), '[,\s]', '', 'g') AS DOUBLE) AS embankment, TRY_CAST(regexp_replace(trim(ditch_area), '[,\s]', '', 'g') AS DOUBLE) AS ditch, TRY_CAST(regexp_replace(trim(reservoir_area), '[,\s]', '', 'g') AS DOUBLE) AS reservoir, TRY_CAST(regexp_replace(trim(fish_farm_area), '[,\s]', '', 'g') AS DOUBLE) AS fish_farm, TRY_CAST(regexp_replace(trim(water_supply_area), '[,\s]', '', 'g') AS DOUBLE) AS water_supply, TRY_CAST(regexp_replace(trim(park_area), '[,\s]', '', 'g') AS DOUBLE) AS park, TRY_CAST(regexp_replace(trim(sports_area), '[,\s]', '', 'g') AS DOUBLE) AS sports, TRY_CAST(regexp_replace(trim(amusement_area), '[,\s]', '', 'g') AS DOUBLE) AS amusement, TRY_CAST(regexp_replace(trim(religious_area), '[,\s]', '', 'g') AS DOUBLE) AS religious, TRY_CAST(regexp_replace(trim(historic_area), '[,\s]', '', 'g') AS DOUBLE) AS historic, TRY_CAST(regexp_replace(trim(cemetery_area), '[,\s]', '', 'g') AS DOUBLE) AS cemetery, TRY_CAST(regexp_replace(trim(misc_area), '[,\s]', '', 'g') AS DOUBLE) AS misc,
         region AS _raw_region
  FROM land_use),
wide AS (
  SELECT * EXCLUDE (_raw_region) FROM typed
  QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY total_area DESC NULLS LAST, paddy ASC NULLS LAST, field ASC NULLS LAST, orchard ASC NULLS LAST, pasture ASC NULLS LAST, forest ASC NULLS LAST, mineral_spring ASC NULLS LAST, salt_farm ASC NULLS LAST, site ASC NULLS LAST, factory ASC NULLS LAST, school ASC NULLS LAST, parking ASC NULLS LAST, gas_station ASC NULLS LAST, warehouse ASC NULLS LAST, road ASC NULLS LAST, railway ASC NULLS LAST, river ASC NULLS LAST, embankment ASC NULLS LAST, ditch ASC NULLS LAST, reservoir ASC NULLS LAST, fish_farm ASC NULLS LAST, water_supply ASC NULLS LAST, park ASC NULLS LAST, sports ASC NULLS LAST, amusement ASC NULLS LAST, religious ASC NULLS LAST, historic ASC NULLS LAST, cemetery ASC NULLS LAST, misc ASC NULLS LAST, _raw_region ASC) = 1),
shares AS (
  SELECT region, year, p.category, p.area,
         CASE WHEN total_area = 0 THEN NULL ELSE p.area / total_area END AS share
  FROM wide, (SELECT unnest([{'category': 'paddy', 'area': paddy}, {'category': 'field', 'area': field}, {'category': 'orchard', 'area': orchard}, {'category': 'pasture', 'area': pasture}, {'category': 'forest', 'area': forest}, {'category': 'mineral_spring', 'area': mineral_spring}, {'category': 'salt_farm', 'area': salt_farm}, {'category': 'site', 'area': site}, {'category': 'factory', 'area': factory}, {'category': 'school', 'area': school}, {'category': 'parking', 'area': parking}, {'category': 'gas_station', 'area': gas_station}, {'category': 'warehouse', 'area': warehouse}, {'category': 'road', 'area': road}, {'category': 'railway', 'area': railway}, {'category': 'river', 'area': river}, {'category': 'embankment', 'area': embankment}, {'category': 'ditch', 'area': ditch}, {'category': 'reservoir', 'area': reservoir}, {'category': 'fish_farm', 'area': fish_farm}, {'category': 'water_supply', 'area': water_supply}, {'category': 'park', 'area': park}, {'category': 'sports', 'area': sports}, {'category': 'amusement', 'area': amusement}, {'category': 'religious', 'area': religious}, {'category': 'historic', 'area': historic}, {'category': 'cemetery', 'area': cemetery}, {'category': 'misc', 'area': misc}]) AS p_struct) t(p)),
valid AS (SELECT * FROM shares WHERE share IS NOT NULL)
SELECT category, year, count(*) AS n, count(DISTINCT share) AS "distinct", avg(share) AS mean, median(share) AS median,
       min(share) AS min, max(share) AS max
FROM valid GROUP BY GROUPING SETS ((category, year), (category))
