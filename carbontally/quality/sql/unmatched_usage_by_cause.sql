WITH lost AS (
    SELECT provider, sku_description, count(*) AS usage_rows,
           count(DISTINCT product) AS project_count, sum(emissions_pct) AS lost_pct
    FROM clean_usage
    ANTI JOIN usable_bills USING (provider, sku_description)
    GROUP BY ALL
)
SELECT provider, sku_description,
       CASE WHEN provider IS NULL OR sku_description IS NULL THEN 'null_key'
            WHEN EXISTS (SELECT 1 FROM raw_sku_bills b
                         WHERE b.provider = l.provider AND b.sku_description = l.sku_description)
                THEN 'null_emissions'
            WHEN sku_description IN (SELECT sku_description FROM usable_bills) THEN 'other_provider'
            WHEN EXISTS (SELECT 1 FROM usable_bills b
                         JOIN folded_descriptions bf USING (sku_description)
                         WHERE b.provider = l.provider AND bf.folded = f.folded)
                THEN 'spelling'
            ELSE 'no_bill' END AS cause,
       usage_rows, project_count, lost_pct
FROM lost l
LEFT JOIN folded_descriptions f USING (sku_description)
