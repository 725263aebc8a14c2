WITH winners AS (
    SELECT file_name, max(file_id) FILTER (NOT superseded) AS file_id, count(*) AS deliveries
    FROM delivered_files
    WHERE export_kind = 'project_usage'
    GROUP BY ALL
)
SELECT file_name, file_id, deliveries, count(line_no) AS stored_rows,
       ifnull(sum(emissions_pct), 0) AS share_pct
FROM winners
LEFT JOIN load_project_usage_exports USING (file_id)
GROUP BY ALL
