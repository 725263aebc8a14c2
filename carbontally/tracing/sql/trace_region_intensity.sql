SELECT region, provider, geographic_zone, timezone, project_count, co2_per_project_kg
FROM mart_co2_by_region
