WITH growth AS (SELECT *, unnest([10, 20, 30, 50]) AS growth_pct FROM exact_baseline),
grid AS (SELECT *, unnest([0, 15, 30, 50]) AS efficiency_gain_pct FROM growth),
targets AS (
    SELECT *, n * growth_pct * 0.01 AS added,
           round(total + added * average, 4) AS linear,
           round(total + added * average * (100 - efficiency_gain_pct) * 0.01, 4) AS optimistic
    FROM grid
)
SELECT growth_pct, efficiency_gain_pct, round(added)::DOUBLE AS new_projects,
       linear::DOUBLE AS projected_co2_kg, optimistic::DOUBLE AS optimistic_co2_target_kg,
       round(linear - optimistic, 1)::DOUBLE AS savings_kg
FROM targets
