WITH projects AS (
    SELECT region, project_id,
           sum(kg) FILTER (year(billing_month) = 2024) AS earlier,
           sum(kg) FILTER (year(billing_month) = 2025) AS later
    FROM dated_rows
    WHERE year(billing_month) IN (2024, 2025)
    GROUP BY ALL
), parts AS (
    SELECT region, sum(earlier) AS kg_2024, sum(later) AS kg_2025,
           sum(later) FILTER (earlier IS NULL) AS arrived_kg,
           sum(earlier) FILTER (later IS NULL) AS left_kg,
           sum(later - earlier) FILTER (later > earlier) AS grown_kg,
           sum(earlier - later) FILTER (later < earlier) AS shrunk_kg
    FROM projects
    GROUP BY ALL
)
SELECT region, ifnull(COLUMNS(* EXCLUDE region), 0)::DOUBLE FROM parts
