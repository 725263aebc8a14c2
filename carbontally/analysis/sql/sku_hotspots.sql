WITH weighed AS (
    SELECT *, sum(kg) OVER (PARTITION BY provider, sku_description, project_id) AS project_kg
    FROM allocated_rows
)
SELECT provider, sku_description, sum(kg)::DOUBLE AS co2_kg,
       count(DISTINCT project_id) AS project_count, count(DISTINCT region) AS region_count,
       first(project_id ORDER BY project_kg DESC, project_id) AS top_project_id,
       max(project_kg)::DOUBLE AS top_project_kg,
       100 * co2_kg / nullif(sum(sum(kg)) OVER (), 0) AS pct_of_total,
       rank() OVER (ORDER BY sum(kg) DESC) AS sku_rank
FROM weighed
GROUP BY provider, sku_description
