WITH starts AS (
    SELECT project_id, min(billing_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(billing_month)) AS cohort_size
    FROM dated_rows
    GROUP BY project_id
), averages AS (
    SELECT billing_month, sum(kg)::DOUBLE / count(DISTINCT project_id) AS average
    FROM dated_rows
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, billing_month)::INTEGER AS age_months,
       cohort_size, count(DISTINCT project_id) AS active_projects, sum(kg)::DOUBLE AS co2_kg,
       if(average > 0, co2_kg / active_projects / average, NULL) AS ratio_to_average
FROM dated_rows
JOIN starts USING (project_id)
JOIN averages USING (billing_month)
GROUP BY cohort_month, billing_month, cohort_size, average
