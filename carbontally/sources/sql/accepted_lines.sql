WITH picked AS (
    SELECT file_id, file_name, export_kind, line_no::BIGINT AS line_no, billing_month,
           [fields[place] FOR place IN places] AS cells
    FROM delivered_lines
    JOIN delivered_files USING (file_id)
    JOIN good_headers USING (file_id)
    WHERE NOT superseded AND line_no > 1 AND line <> '' AND len(fields) = width
)
SELECT *, try_cast(cells[5] AS DOUBLE) AS figure
FROM picked
WHERE cells[5] IS NULL
   OR regexp_full_match(cells[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(figure)
