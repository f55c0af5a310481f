-- reads: scoped_report
SELECT * EXCLUDE (scope) FROM scoped_report
