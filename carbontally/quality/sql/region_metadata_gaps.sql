WITH mentions AS (
    SELECT region, product, emissions_pct FROM clean_usage
    UNION ALL BY NAME
    SELECT region_id AS region, geographic_zone IS NULL OR timezone IS NULL AS incomplete
    FROM dim_regions
)
SELECT region, count(incomplete) AS dimension_rows, count(product) AS usage_rows,
       count(DISTINCT product) AS project_count, ifnull(sum(emissions_pct), 0) AS share_pct,
       CASE WHEN dimension_rows = 0 THEN 'missing'
            WHEN dimension_rows > 1 THEN 'repeated'
            WHEN bool_or(incomplete) THEN 'incomplete'
            WHEN usage_rows = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM mentions
WHERE region IS NOT NULL
GROUP BY region
