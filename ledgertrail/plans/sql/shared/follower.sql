-- Each transfer's followers, in the shape of candidates.
-- reads: link
SELECT a AS root, b AS leg, (row_number() OVER (PARTITION BY a.id ORDER BY b.id) - 1)::INT AS place FROM link
