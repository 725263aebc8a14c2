-- Quotients are cut off at six decimals in integer arithmetic, so that halves round exactly.
WITH per_region AS (
    SELECT region, provider, geographic_zone, timezone,
           round(sum(kg), 2)::DOUBLE AS total_co2_kg,
           count(DISTINCT project_id) AS project_count,
           count(DISTINCT sku_description) AS sku_count,
           round((sum(kg) * 1000000)::HUGEINT // project_count, -2) / 1e6 AS co2_per_project_kg,
           round(ifnull(sum(kg) FILTER (usage_category = 'Compute'), 0), 2)::DOUBLE
               AS co2_compute_kg,
           round(ifnull(sum(kg) FILTER (usage_category = 'Storage'), 0), 2)::DOUBLE
               AS co2_storage_kg,
           round(ifnull(sum(kg) FILTER (usage_category = 'Data Transfer'), 0), 2)::DOUBLE
               AS co2_data_transfer_kg,
           round((round(sum(kg), 2) * 100)::HUGEINT * 100000000
                 // nullif((sum(round(sum(kg), 2)) OVER () * 100)::HUGEINT, 0), -2) / 1e6
               AS pct_of_total_co2
    FROM regional_rows
    GROUP BY region, provider, geographic_zone, timezone
), ranked AS (
    SELECT *,
           (SELECT 1 + count(*) FROM per_region g WHERE g.co2_per_project_kg < r.co2_per_project_kg)
               AS greenness_rank
    FROM per_region r
), tiers (first_rank, greenness) AS (
    -- Greenness labels, each with the first rank that earns it.
    VALUES (1, 'Lowest Carbon'), (2, 'Very Low Carbon'), (3, 'Low Carbon'),
           (5, 'Medium Carbon'), (7, 'High Carbon'), (9, 'Very High Carbon')
)
SELECT ranked.*, greenness
FROM ranked ASOF JOIN tiers ON greenness_rank >= first_rank
