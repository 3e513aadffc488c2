-- All stored snapshots of each shop, newest first.
SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY scraped_at DESC, id DESC) AS rank
FROM product_snapshots
