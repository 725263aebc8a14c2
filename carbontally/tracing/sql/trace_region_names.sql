SELECT region_host, region, count(*) AS count FROM clean_usage GROUP BY ALL
