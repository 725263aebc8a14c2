WITH projects AS (
    SELECT project_id, sum(kg) AS total FROM customer_rows GROUP BY ALL HAVING total > 0
)
SELECT project_id, total::DOUBLE AS co2_kg,
       row_number() OVER listed AS list_position,
       (sum(total) OVER listed)::DOUBLE AS cumulative_kg,
       100 * cumulative_kg / sum(total) OVER () AS cumulative_pct,
       5 * (sum(total) OVER listed - total) < 4 * sum(total) OVER () AS in_top_80
FROM projects
WINDOW listed AS (ORDER BY total DESC, project_id)
