WITH loads AS (
    SELECT *, make_timestamp(epoch_us(loaded_at)) >= billing_month + INTERVAL '1 month 15 days'
                  AS late
    FROM (SELECT *, true AS is_bill FROM usable_bills
          UNION ALL BY NAME
          SELECT *, false AS is_bill FROM clean_usage)
    WHERE provider IS NOT NULL AND billing_month IS NOT NULL
), pairs AS (
    SELECT billing_month, provider, b.late OR u.late AS late,
           b.total_emissions_kgco2 * u.emissions_pct / 100 AS kg
    FROM loads b
    JOIN loads u USING (billing_month, provider, sku_description)
    WHERE b.is_bill AND NOT u.is_bill
), amounts AS (
    SELECT billing_month, provider, sum(kg) FILTER (NOT late) AS at_close_kg,
           sum(kg) FILTER (late) AS restated_kg, sum(kg) AS final_kg
    FROM pairs
    GROUP BY ALL
), counts AS (
    SELECT billing_month, provider, count(*) FILTER (late AND is_bill) AS late_bill_rows,
           count(*) FILTER (late AND NOT is_bill) AS late_usage_rows
    FROM loads
    GROUP BY ALL
)
SELECT billing_month, provider, ifnull(COLUMNS('_kg$'), 0), late_bill_rows, late_usage_rows
FROM counts
LEFT JOIN amounts USING (billing_month, provider)
