SELECT file_id, len(fields) AS width, [list_position(fields, name) FOR name IN required] AS places
FROM delivered_lines
JOIN delivered_files USING (file_id)
WHERE line_no = 1
  AND list_sort([field FOR field IN fields IF list_contains(required, field)]) = list_sort(required)
