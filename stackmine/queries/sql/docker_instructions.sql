-- The ENV and RUN instructions of every Dockerfile, numbered among all its instructions.
WITH code AS (
    SELECT file_id, line_no, regexp_replace(line, '\\[ \t]*$', '') AS text,
           count(*) FILTER (NOT regexp_matches(line, '\\[ \t]*$')) OVER earlier AS instruction_no
    FROM file_lines
    WHERE ftype = 'Dockerfile' AND NOT regexp_matches(line, '^[ \t]*(#|$)')
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), joined AS (
    SELECT file_id, instruction_no, trim(string_agg(text, '' ORDER BY line_no), ' ' || chr(9)) AS instruction
    FROM code
    GROUP BY file_id, instruction_no
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY instruction_no))::INT AS pos,
       upper(regexp_extract(instruction, '^[^ \t]+')) AS op, regexp_replace(instruction, '^[^ \t]+[ \t]*', '') AS arg
FROM joined
WHERE instruction <> ''
QUALIFY op IN ('ENV', 'RUN')
