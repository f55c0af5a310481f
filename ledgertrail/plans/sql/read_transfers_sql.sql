-- reads: transfer
SELECT * EXCLUDE (id, scope) FROM transfer
