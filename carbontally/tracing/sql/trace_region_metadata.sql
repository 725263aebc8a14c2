SELECT region, geographic_zone, timezone, count(*) AS count FROM stg_project_usage GROUP BY ALL
