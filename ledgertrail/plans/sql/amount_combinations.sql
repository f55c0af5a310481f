-- reads: combination
SELECT root.* EXCLUDE (id, scope), combination_no, positions, total FROM combination
