SELECT bill.file_name, bill.written_at AS sbom_at,
    if(report.file_name IS NULL, 'overdue', 'scanned') AS state, report.written_at AS report_at,
    (epoch_us(report.written_at) - epoch_us(bill.written_at)) // 1000000 AS lag_seconds
FROM sboms bill
LEFT JOIN grype_reports report ON report.file_name = bill.file_name
    AND report.written_at BETWEEN bill.written_at AND bill.written_at + INTERVAL 24 HOUR
