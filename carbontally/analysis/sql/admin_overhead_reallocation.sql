WITH projects AS (
    SELECT project_id, sum(kg)::DOUBLE AS own_kg,
           (SELECT ifnull(sum(kg), 0)::DOUBLE FROM allocated_rows WHERE is_admin_project)
               AS admin_kg
    FROM customer_rows
    GROUP BY project_id
)
SELECT project_id, own_kg,
       if(own_kg > 0, admin_kg * own_kg / sum(greatest(own_kg, 0)) OVER (), 0) AS overhead_kg,
       own_kg + overhead_kg AS loaded_kg
FROM projects
