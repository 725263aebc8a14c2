WITH units AS (
    SELECT project_id, provider, sku_description, sum(kg) AS extent
    FROM allocated_rows
    GROUP BY ALL
    HAVING extent > 0
), laid_out AS (
    SELECT *, 400 * sum(extent) OVER (ORDER BY project_id, provider, sku_description) AS ends_at
    FROM units
), points AS (
    SELECT total, total * unnest(range(1, 400, 2))::INTEGER AS falls_at
    FROM (SELECT sum(extent) AS total FROM units)
)
SELECT project_id, provider, sku_description, extent::DOUBLE AS co2_kg, count(*) AS hits,
       count(*) * any_value(total)::DOUBLE / 200 AS represented_kg
FROM points
ASOF JOIN laid_out ON falls_at <= ends_at
GROUP BY ALL
