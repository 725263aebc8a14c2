WITH totals AS (
    SELECT usage_category, (round(sum(kg), 4) * 10000)::HUGEINT AS units
    FROM allocated_rows
    GROUP BY ALL
)
SELECT usage_category,
       units / 1e4 AS total_co2_kg,
       round(units * 100000000 // nullif(sum(units) OVER (), 0), -2) / 1e6 AS pct_of_total_co2
FROM totals
