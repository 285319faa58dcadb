WITH artifacts AS {{bill_artifacts}}
SELECT * FROM {{artifact_matches}}
