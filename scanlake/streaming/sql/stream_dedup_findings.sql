SELECT DISTINCT repository, type, vulnerability_id, location, package_name, installed_version,
    detected_at
FROM findings WHERE received_at <= detected_at + INTERVAL 7 DAY
