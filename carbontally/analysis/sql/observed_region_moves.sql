WITH by_region AS (
    SELECT project_id, billing_month, region, count(*) AS n, sum(kg) AS kg
    FROM dated_rows
    WHERE region IS NOT NULL
    GROUP BY ALL
), homes AS (
    SELECT project_id, billing_month, first(region ORDER BY n DESC, region) AS home, sum(kg) AS kg
    FROM by_region
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY billing_month)
              - row_number() OVER (PARTITION BY project_id, home ORDER BY billing_month) AS run
    FROM homes
), stays AS (
    SELECT project_id, home, run, min(billing_month) AS move_month, count(*) AS n,
           sum(kg)::DOUBLE / count(*) AS monthly_kg
    FROM runs
    GROUP BY ALL
)
SELECT project_id, move_month, lag(home) OVER own AS from_region, home AS to_region,
       lag(n) OVER own AS months_before, n AS months_after,
       lag(monthly_kg) OVER own AS monthly_kg_before, monthly_kg AS monthly_kg_after
FROM stays
WINDOW own AS (PARTITION BY project_id ORDER BY move_month)
QUALIFY from_region IS NOT NULL
