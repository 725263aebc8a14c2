WITH project_months AS (
    SELECT project_id, billing_month, sum(kg) AS kg FROM dated_rows GROUP BY ALL
)
SELECT project_id, min(billing_month) AS idle_since, max(billing_month) AS last_month,
       count(*) AS idle_months, kg::DOUBLE AS monthly_kg, sum(kg)::DOUBLE AS idle_kg
FROM project_months m
WHERE kg > 0
  AND date_diff('month', billing_month, (SELECT max(billing_month) FROM project_months))
      = (SELECT count(*) FROM project_months later
         WHERE later.project_id = m.project_id
           AND later.billing_month > m.billing_month AND later.kg = m.kg)
GROUP BY project_id, kg
HAVING count(*) >= 3
