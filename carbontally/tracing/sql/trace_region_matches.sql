SELECT project_id, region, geographic_zone, timezone
FROM clean_usage
LEFT JOIN dim_regions ON region_id = region
