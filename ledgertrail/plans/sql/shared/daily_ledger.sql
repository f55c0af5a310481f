-- Each partition as a scope of its own.
-- reads: usable
SELECT partition_dt AS scope, * FROM usable
