-- One snapshot per product within each run: the one with the highest id.
SELECT * FROM product_snapshots
QUALIFY row_number() OVER (PARTITION BY source_name, scrape_run_id, external_id ORDER BY id DESC) = 1
