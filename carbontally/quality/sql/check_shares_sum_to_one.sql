WITH shares AS (SELECT fsum(usage_pct_of_total) AS total FROM stg_project_usage)
SELECT round(100 * total, 6) AS total_pct, abs(total - 1) AS deviation_from_100pct
FROM shares
WHERE deviation_from_100pct > 0.00001
