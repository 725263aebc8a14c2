SELECT project_id, geographic_zone, region, intensity, sum(kg)::DOUBLE AS co2_kg
FROM regional_rows
JOIN rated_sites USING (geographic_zone, region)
GROUP BY ALL
HAVING co2_kg > 0
