SELECT model, row_count AS candidate_rows, count(*) AS checks_run,
       count(*) FILTER (status = 'error') AS failed_checks,
       sum(q.failures)::BIGINT AS failures,
       failed_checks = 0 AS published,
       if(failed_checks = 0, row_count, 0) AS published_rows
FROM build_all_models
JOIN quality_report q USING (model)
WHERE layer = 'marts'
GROUP BY model, row_count
