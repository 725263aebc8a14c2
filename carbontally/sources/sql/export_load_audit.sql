WITH counted AS (
    SELECT file_id, file_name, export_kind,
           CASE WHEN required IS NULL THEN 'unknown_kind'
                WHEN superseded THEN 'superseded'
                WHEN csv_text IS NULL OR csv_text = '' THEN 'empty'
                WHEN file_id NOT IN (SELECT file_id FROM good_headers) THEN 'bad_header'
                ELSE 'loaded' END AS status,
           ifnull(len([line FOR line IN text_lines[2:] IF line <> '']), 0) AS data_lines,
           (SELECT count(*) FROM accepted_lines a WHERE a.file_id = f.file_id) AS accepted_lines
    FROM delivered_files f
)
SELECT *, if(status IN ('loaded', 'bad_header'), data_lines - accepted_lines, 0) AS rejected_lines
FROM counted
