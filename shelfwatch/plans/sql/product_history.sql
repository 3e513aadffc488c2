-- The last ten snapshots of every product by time.
SELECT * FROM (
    SELECT source_name, external_id,
           CAST(row_number() OVER (PARTITION BY source_name, external_id
                                   ORDER BY scraped_at DESC, id DESC) AS INTEGER) AS rank,
           id, scrape_run_id, product_name, currency, listed_price, sale_price, availability, scraped_at
    FROM product_snapshots)
WHERE rank <= 10
