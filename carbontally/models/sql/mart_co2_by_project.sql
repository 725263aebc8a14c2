-- Quotients are cut off at six decimals in integer arithmetic, so that halves round exactly.
SELECT project_id, region, is_admin_project, provider,
       round(sum(kg), 4)::DOUBLE AS total_co2_kg,
       round(ifnull(sum(kg) FILTER (usage_category = 'Compute'), 0), 4)::DOUBLE AS co2_compute_kg,
       round(ifnull(sum(kg) FILTER (usage_category = 'Storage'), 0), 4)::DOUBLE AS co2_storage_kg,
       round(ifnull(sum(kg) FILTER (usage_category = 'Data Transfer'), 0), 4)::DOUBLE
           AS co2_data_transfer_kg,
       round(ifnull(sum(kg) FILTER (usage_category = 'Other'), 0), 4)::DOUBLE AS co2_other_kg,
       count(DISTINCT sku_description) AS sku_count,
       bool_or(is_uncategorized) AS has_uncategorized_skus,
       round((round(sum(kg), 4) * 10000)::HUGEINT * 100000000
             // nullif((sum(round(sum(kg), 4)) OVER () * 10000)::HUGEINT, 0), -2) / 1e6
           AS pct_of_total_co2,
       rank() OVER (ORDER BY round(sum(kg), 4) DESC) AS co2_rank
FROM allocated_rows
GROUP BY project_id, region, is_admin_project, provider
