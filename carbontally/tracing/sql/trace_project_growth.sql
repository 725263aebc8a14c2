SELECT current_projects, growth_pct, new_projects, projected_projects_20pct_growth
FROM mart_co2_forecast
