-- Every configured shop, enabled or not, ranked by name.
SELECT name, enabled, base_url, scraper, fetcher, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank
FROM shops
