SELECT projected_co2_kg, optimistic_co2_target_kg, co2_savings_green_routing_kg
FROM mart_co2_forecast
