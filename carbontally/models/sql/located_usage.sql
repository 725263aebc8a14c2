SELECT u.*,
       ifnull(d.geographic_zone, 'Unknown') AS geographic_zone,
       ifnull(d.timezone, 'Unknown') AS timezone
FROM clean_usage u
LEFT JOIN dim_regions d ON d.region_id = u.region
