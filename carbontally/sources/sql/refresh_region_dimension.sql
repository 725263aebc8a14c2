SELECT region_id, provider, geographic_zone, timezone, status, fetched_at AS updated_at
FROM valid_region_updates
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY fetched_at DESC, update_id DESC) = 1
UNION ALL
SELECT region_id, provider, geographic_zone, timezone, 'active', NULL
FROM dim_regions
ANTI JOIN valid_region_updates USING (region_id)
