SELECT count(DISTINCT project_id) AS n,
       round(sum(kg), 4) AS total,
       round((sum(kg) * 1000000)::BIGINT // nullif(n, 0) * 0.000001, 4) AS average
FROM customer_rows
