-- First page (100 rows) of the catalog export of the first shop by name.
WITH log AS (
    SELECT DISTINCT * FROM run_log
),
current_row AS (
    SELECT * FROM log
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1
),
last_success AS (
    SELECT run_id, records_fetched, records_inserted FROM log
    WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1
),
first_start AS (
    SELECT run_id, min(started_at) AS started_at FROM log GROUP BY run_id
),
ledger AS (
    SELECT c.run_id, c.source_name, c.status, f.started_at, c.finished_at,
           coalesce(s.records_fetched, 0) AS records_fetched,
           coalesce(s.records_inserted, 0) AS records_inserted,
           c.error_message
    FROM current_row c
    JOIN first_start f USING (run_id)
    LEFT JOIN last_success s USING (run_id)
),
catalog AS (
    SELECT s.* FROM product_snapshots s
    WHERE s.scrape_run_id IN (SELECT run_id FROM ledger WHERE status = 'succeeded')
    QUALIFY row_number() OVER (PARTITION BY s.source_name, s.external_id ORDER BY s.id DESC) = 1
),
latest_products AS (
    SELECT source_name, external_id, product_name, brand, category, product_url,
           CASE WHEN json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.image_url') END AS image_url,
           currency, listed_price, sale_price,
           coalesce(sale_price, listed_price) AS effective_price,
           coalesce(sale_price < listed_price, false) AS is_discounted,
           availability,
           CASE lower(trim(availability)) WHEN 'in_stock' THEN 'available'
                                          WHEN 'out_of_stock' THEN 'unavailable'
                                          ELSE 'unknown' END AS availability_group,
           scraped_at,
           CAST(timezone('UTC', scraped_at) AS DATE) AS scrape_date,
           scrape_run_id,
           CAST(row_number() OVER (PARTITION BY source_name ORDER BY product_name, external_id) AS INTEGER) AS rank
    FROM catalog
)
SELECT * FROM (
    SELECT source_name, external_id, product_name, brand, category, product_url, image_url, currency, is_discounted,
           listed_price, sale_price, effective_price, availability, availability_group, scraped_at,
           row_number() OVER (ORDER BY product_name, external_id) AS position
    FROM latest_products
    WHERE source_name = (SELECT min(name) FROM shops))
WHERE position <= 100
