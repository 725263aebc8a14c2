SELECT 'raw_' || export_kind AS raw_table, billing_month, count(*) AS count
FROM accepted_lines
GROUP BY ALL
