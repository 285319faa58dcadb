-- The first artifact with each id of a bill.
SELECT file_name, id, name, type FROM {{bill_artifacts}} WHERE id IS NOT NULL
QUALIFY artifact_index = min(artifact_index) OVER (PARTITION BY file_name, id)
