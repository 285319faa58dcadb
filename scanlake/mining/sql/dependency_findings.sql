SELECT * EXCLUDE (file_name, item) FROM {{report_matches}}
