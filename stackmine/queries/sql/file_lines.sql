-- The numbered lines of every build file.
SELECT file_id, ftype, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines FROM build_files)
