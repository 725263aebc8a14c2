WITH items AS (
    SELECT project_id, provider, sku_description, sum(kg)::DOUBLE AS co2_kg
    FROM customer_rows
    GROUP BY ALL
), itemised AS (
    SELECT project_id,
           list(struct_pack(provider, sku_description, co2_kg)
                ORDER BY co2_kg DESC, provider, sku_description) AS sku_lines
    FROM items
    GROUP BY ALL
), headings AS (
    SELECT project_id, sum(kg)::DOUBLE AS total_co2_kg,
           list_sort(list_distinct(list(region))) AS regions
    FROM customer_rows
    GROUP BY ALL
)
SELECT * FROM headings JOIN itemised USING (project_id)
