-- Stored snapshots of the enabled shops.
SELECT * FROM product_snapshots WHERE source_name IN (SELECT name FROM shops WHERE enabled)
