-- Every line of every file. Its fields are null where the quoting is broken.
WITH numbered AS (
    SELECT file_id, unnest(text_lines) AS line, generate_subscripts(text_lines, 1) AS line_no
    FROM delivered_files
)
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[1:-2]), '')
           FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM numbered
