-- reads: typed_row
SELECT * RENAME (row_id AS extract_row) FROM typed_row
