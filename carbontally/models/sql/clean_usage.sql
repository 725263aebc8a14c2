SELECT *,
       product AS project_id,
       replace(region_host, '.paas.example', '') AS region,
       emissions_pct / 100 AS usage_pct_of_total,
       (region_host IN ('admin.paas.example', 'lab.vpn.internal.paas.example')) IS TRUE
           AS is_admin_project
FROM raw_project_usage
WHERE product IS NOT NULL AND emissions_pct IS NOT NULL
