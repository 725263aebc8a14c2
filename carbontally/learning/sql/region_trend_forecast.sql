WITH points AS (
    SELECT region, kg::DOUBLE AS y, max(billing_month) OVER () AS last_month,
           date_diff('month', last_month, billing_month) AS x
    FROM region_months
), trends AS (
    SELECT region, last_month, count(*) AS history_months, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, unnest(range(1, 13)) AS ahead
    FROM points
    GROUP BY region, last_month
    HAVING count(*) >= 6
)
SELECT region, (last_month + to_months(ahead::INTEGER))::DATE AS forecast_month, history_months,
       slope AS slope_kg_per_month, greatest(intercept + slope * ahead, 0) AS forecast_kg
FROM trends
