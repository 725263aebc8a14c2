WITH footprints AS (
    SELECT region, usage_category, project_id, sum(kg)::DOUBLE AS co2_kg
    FROM customer_rows
    WHERE region IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count,
       median(co2_kg) OVER peers AS peer_median_kg,
       100 * (rank() OVER (peers ORDER BY co2_kg) - 1) / peer_count AS pct_peers_below,
       if(peer_median_kg > 0, co2_kg / peer_median_kg, NULL) AS ratio_to_median
FROM footprints
WINDOW peers AS (PARTITION BY region, usage_category)
