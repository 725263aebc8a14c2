WITH compared AS (SELECT *, min(co2_per_project_kg) OVER () AS best FROM mart_co2_by_region)
SELECT region, provider, geographic_zone, timezone,
       (project_count * 0.2)::DOUBLE AS new_projects,
       total_co2_kg + new_projects * co2_per_project_kg AS linear_target_kg,
       total_co2_kg + new_projects * co2_per_project_kg * 0.7 AS optimistic_target_kg,
       total_co2_kg + new_projects * best AS greenest_routing_target_kg,
       best::DECIMAL(28, 4) <= 0.7 * co2_per_project_kg::DECIMAL(28, 4) AS gain_is_reachable
FROM compared
