-- The lines of every requirements file up to their comment, marker or version.
SELECT file_id, line_no, trim(string_split_regex(line, '#|;|==|<|>|!=|~=')[1], ' ' || chr(9)) AS line_text
FROM file_lines
WHERE ftype = 'Requirements' AND NOT regexp_matches(line, '^[ \t]*(--|[0-9]{3})') AND line_text <> ''
