-- All snapshots of the newest run that has snapshots, in id order.
SELECT *, row_number() OVER (ORDER BY id) AS rank
FROM product_snapshots
WHERE scrape_run_id = (SELECT max(scrape_run_id) FROM product_snapshots)
