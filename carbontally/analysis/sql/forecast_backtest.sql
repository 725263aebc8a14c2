WITH years AS (
    SELECT provider,
           count(DISTINCT project_id) FILTER (year(billing_month) = 2024) AS projects_2024,
           count(DISTINCT project_id) FILTER (year(billing_month) = 2025) AS projects_2025,
           sum(kg) FILTER (year(billing_month) = 2024) AS base,
           ifnull(sum(kg) FILTER (year(billing_month) = 2025), 0) AS actual
    FROM dated_rows
    GROUP BY ROLLUP (provider)
    HAVING projects_2024 > 0
), targets AS (
    SELECT *,
           projects_2024 * 0.2 * round((base * 1000000)::BIGINT // projects_2024 * 0.000001, 4)
               AS increase,
           round(round(base, 4) + increase, 4) AS linear,
           round(round(base, 4) + increase * 0.7, 4) AS optimistic
    FROM years
)
SELECT provider, projects_2024, projects_2025, linear::DOUBLE AS linear_target_kg,
       optimistic::DOUBLE AS optimistic_target_kg, actual::DOUBLE AS actual_kg,
       CASE WHEN actual <= optimistic THEN 'optimistic_met'
            WHEN actual <= linear THEN 'linear_met' ELSE 'missed' END AS verdict
FROM targets
