-- The newest usable answer for each pip package.
SELECT * EXCLUDE (fetched_at) FROM stream_registry_upsert
