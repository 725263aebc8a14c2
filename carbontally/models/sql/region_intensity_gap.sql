SELECT first(region ORDER BY co2_per_project_kg, region) AS greenest_region,
       min(co2_per_project_kg) AS greenest_kg_per_project,
       first(region ORDER BY co2_per_project_kg DESC, region) AS least_green_region,
       max(co2_per_project_kg) AS least_green_kg_per_project,
       if(greenest_kg_per_project > 0, least_green_kg_per_project / greenest_kg_per_project, NULL)
           AS intensity_ratio
FROM mart_co2_by_region
