-- The text rows to be typed: by default, those of the extract.
SELECT extract_row AS row_id, true AS well_formed, payer, payee, paid_at, amount FROM transfer_extracts
