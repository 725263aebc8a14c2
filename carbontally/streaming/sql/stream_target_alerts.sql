WITH budgets AS (
    SELECT project_id, 1.2 * sum(kg) AS budget
    FROM dated_rows
    WHERE year(billing_month) = 2024
    GROUP BY ALL
    HAVING budget > 0
), totals AS (
    SELECT project_id, loaded_at,
           sum(kg) OVER (PARTITION BY project_id ORDER BY loaded_at) AS so_far,
           sum(kg) OVER (PARTITION BY project_id) AS in_the_end
    FROM dated_rows
    WHERE year(billing_month) = 2025
)
SELECT project_id, budget::DOUBLE AS budget_kg, min(loaded_at) AS crossed_at,
       arg_min(so_far, loaded_at)::DOUBLE AS kg_at_crossing, in_the_end::DOUBLE AS final_kg
FROM totals
JOIN budgets USING (project_id)
WHERE so_far > budget
GROUP BY ALL
