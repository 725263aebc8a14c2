WITH best AS (
    SELECT geographic_zone, min(struct_pack(intensity, region)) AS nearby,
           min(min(struct_pack(intensity, region))) OVER () AS anywhere
    FROM rated_sites
    GROUP BY geographic_zone
)
SELECT project_id, geographic_zone, region, co2_kg,
       nearby.region AS zone_target,
       co2_kg * (intensity - nearby.intensity) / intensity AS zone_saving_kg,
       anywhere.region AS global_target,
       co2_kg * (intensity - anywhere.intensity) / intensity AS global_saving_kg
FROM site_footprints
JOIN best USING (geographic_zone)
