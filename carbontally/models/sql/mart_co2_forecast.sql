WITH targets AS (
    SELECT *, n * 0.2 * average AS increase,
           round(total + increase, 4) AS linear, round(total + increase * 0.7, 4) AS optimistic
    FROM exact_baseline
)
SELECT n AS current_projects,
       total::DOUBLE AS current_total_co2_kg,
       average::DOUBLE AS avg_co2_per_project_kg,
       round(n * 1.2)::DOUBLE AS projected_projects_20pct_growth,
       round(n * 0.2)::DOUBLE AS new_projects,
       linear::DOUBLE AS projected_co2_kg,
       round(increase, 4)::DOUBLE AS co2_increase_kg,
       20::DOUBLE AS growth_pct,
       optimistic::DOUBLE AS optimistic_co2_target_kg,
       round(linear - optimistic, 1)::DOUBLE AS co2_savings_green_routing_kg
FROM targets
