SELECT * FROM {{sarif_findings}} UNION ALL SELECT * FROM {{dependency_findings}}
