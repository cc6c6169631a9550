-- The URL of each manifest row that has all three fields.
SELECT entry_id, ftype, listed_at,
       'https://raw.example/' || repo || '/' || string_split(git_ref, '/')[-1] || '/' || file_path AS url
FROM manifest_rows
WHERE regexp_matches(repo, '[^ \t]') AND regexp_matches(git_ref, '[^ \t]') AND regexp_matches(file_path, '[^ \t]')
