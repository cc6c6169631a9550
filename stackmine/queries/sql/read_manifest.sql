-- The manifest rows as a CSV file gives them back, with empty fields as null.
SELECT ftype, nullif(repo, '') AS repo, nullif(git_ref, '') AS git_ref, nullif(file_path, '') AS file_path,
       entry_id IN (SELECT entry_id FROM listed_urls) AS is_complete
FROM manifest_rows
