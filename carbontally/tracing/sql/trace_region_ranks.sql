SELECT region, provider, geographic_zone, timezone, co2_per_project_kg, greenness_rank
FROM mart_co2_by_region
