-- The transfers between two accounts that relay or are relayed.
-- reads: relay
SELECT t.* FROM (SELECT a AS t FROM relay UNION SELECT b FROM relay) WHERE t.src_id <> t.dst_id
