WITH fates AS (
    SELECT *,
           CASE WHEN product IS NULL THEN 'no_project'
                WHEN emissions_pct IS NULL THEN 'no_share'
                WHEN NOT EXISTS (SELECT 1 FROM usable_bills b WHERE b.provider = u.provider
                                 AND b.sku_description = u.sku_description) THEN 'no_bill'
                WHEN region_host IN ('admin.paas.example', 'lab.vpn.internal.paas.example')
                    THEN 'admin'
                WHEN region_host IS NULL THEN 'no_region'
                WHEN replace(region_host, '.paas.example', '') = 'lab.vpn.internal'
                    THEN 'internal_region'
                ELSE 'reported' END AS fate
    FROM raw_project_usage u
)
SELECT provider, fate, count(*) AS usage_rows, ifnull(sum(emissions_pct), 0) AS share_pct,
       count(DISTINCT product) AS project_count
FROM fates
GROUP BY ALL
