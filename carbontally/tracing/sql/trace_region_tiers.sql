SELECT region, provider, geographic_zone, timezone, greenness_rank, greenness
FROM mart_co2_by_region
