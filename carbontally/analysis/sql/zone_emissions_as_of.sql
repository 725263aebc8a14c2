WITH in_force AS (
    SELECT region, billing_month, geographic_zone, timezone
    FROM region_months
    JOIN valid_region_updates
      ON region_id = region AND epoch_us(fetched_at) <= epoch_us(billing_month::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY region, billing_month
                               ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT billing_month,
       ifnull(f.geographic_zone, 'Unknown') AS geographic_zone,
       ifnull(f.timezone, 'Unknown') AS timezone,
       sum(kg)::DOUBLE AS co2_kg, count(DISTINCT project_id) AS project_count
FROM dated_rows
LEFT JOIN in_force f USING (region, billing_month)
GROUP BY 1, 2, 3
