WITH levels AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS detail_level FROM customer_rows)
SELECT detail_level,
       if(detail_level >= 1, provider, NULL) AS provider,
       if(detail_level >= 2, geographic_zone, NULL) AS geographic_zone,
       if(detail_level >= 3, region, NULL) AS region,
       if(detail_level >= 4, usage_category, NULL) AS usage_category,
       sum(kg)::DOUBLE AS co2_kg,
       count(DISTINCT project_id) AS project_count,
       count(DISTINCT sku_description) AS sku_count,
       co2_kg / project_count AS co2_per_project_kg
FROM levels
GROUP BY 1, 2, 3, 4, 5
