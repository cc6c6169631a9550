-- The files that a layout in numbered folders gives back.
SELECT file_id, ftype, file_text, strlen(file_text) AS n_bytes
FROM build_files
WHERE ftype IN ('Dockerfile', 'Requirements') AND file_text <> ''
