SELECT region, billing_month, sum(kg) AS kg, count(DISTINCT project_id) AS project_count
FROM dated_rows
WHERE region IS NOT NULL
GROUP BY ALL
