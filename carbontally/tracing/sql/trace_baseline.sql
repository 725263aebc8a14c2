SELECT current_projects, current_total_co2_kg, avg_co2_per_project_kg FROM mart_co2_forecast
