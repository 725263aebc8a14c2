SELECT t.region, t.billing_month, t.kg::DOUBLE AS co2_kg, t.project_count,
       co2_kg / t.project_count AS co2_per_project_kg,
       if(m.kg > 0, 100 * (t.kg - m.kg)::DOUBLE / m.kg, NULL) AS month_change_pct,
       if(y.kg > 0, 100 * (t.kg - y.kg)::DOUBLE / y.kg, NULL) AS year_change_pct,
       (sum(t.kg) OVER (PARTITION BY t.region, year(t.billing_month)
                        ORDER BY t.billing_month))::DOUBLE AS year_to_date_kg
FROM region_months t
LEFT JOIN region_months m
  ON m.region = t.region AND m.billing_month = t.billing_month - INTERVAL 1 MONTH
LEFT JOIN region_months y
  ON y.region = t.region AND y.billing_month = t.billing_month - INTERVAL 1 YEAR
