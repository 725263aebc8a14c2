WITH totals AS (
    SELECT (SELECT sum(kg) FROM allocated_rows) AS allocated_kg,
           (SELECT sum(kg) FROM allocated_rows WHERE is_admin_project) AS admin_kg,
           (SELECT sum(kg) FROM customer_rows WHERE region IS NULL) AS no_region_kg,
           (SELECT sum(kg) FROM customer_rows WHERE region = 'lab.vpn.internal')
               AS internal_region_kg,
           (SELECT sum(kg) FROM regional_rows) AS regional_kg,
           (SELECT sum(total_co2_kg::DECIMAL(28, 4)) FROM mart_co2_by_project) AS project_mart_kg,
           (SELECT current_total_co2_kg FROM mart_co2_forecast) AS forecast_kg,
           (SELECT sum(total_co2_kg::DECIMAL(28, 2)) FROM mart_co2_by_region) AS region_mart_kg
)
SELECT ifnull(COLUMNS(*), 0)::DOUBLE FROM totals
