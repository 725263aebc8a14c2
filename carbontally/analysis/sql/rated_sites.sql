SELECT geographic_zone, region, count(DISTINCT project_id) AS projects,
       round((sum(kg) * 1000000)::BIGINT // projects, -2) AS intensity
FROM regional_rows
WHERE geographic_zone <> 'Unknown'
GROUP BY geographic_zone, region
HAVING intensity > 0
