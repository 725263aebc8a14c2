WITH by_sku AS (
    SELECT project_id, billing_month, sku_description, sum(kg) AS kg FROM dated_rows GROUP BY ALL
), project_months AS (
    SELECT project_id, billing_month, (sum(kg) * 1000000)::BIGINT AS mg,
           first(sku_description ORDER BY kg DESC, sku_description) AS top_sku
    FROM by_sku
    GROUP BY ALL
)
SELECT t.project_id, t.billing_month, t.mg / 1e6 AS co2_kg, count(*) AS history_months,
       median(h.mg) / 1e6 AS usual_kg, t.mg / median(h.mg) AS spike_ratio, t.top_sku
FROM project_months t
JOIN project_months h
  ON h.project_id = t.project_id
 AND date_diff('month', h.billing_month, t.billing_month) BETWEEN 1 AND 6
GROUP BY t.project_id, t.billing_month, t.mg, t.top_sku
HAVING count(*) >= 3 AND median(h.mg) > 0 AND t.mg > 3 * median(h.mg)
