WITH monthly AS (
    SELECT billing_month, region, provider, sum(kg)::DOUBLE AS co2_kg,
           count(DISTINCT project_id) AS project_count,
           round((sum(kg) * 1000000)::BIGINT // project_count, -2) / 1e6 AS co2_per_project_kg
    FROM regional_rows
    WHERE billing_month IS NOT NULL
    GROUP BY billing_month, region, provider
)
SELECT *, rank() OVER (PARTITION BY billing_month ORDER BY co2_per_project_kg) AS greenness_rank
FROM monthly
