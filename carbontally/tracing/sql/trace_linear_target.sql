SELECT current_total_co2_kg, co2_increase_kg, projected_co2_kg FROM mart_co2_forecast
