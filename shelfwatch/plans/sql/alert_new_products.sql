-- Per shop, up to twenty products new in the latest successful run, by name then id.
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
),
recent_runs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY run_id DESC) AS rn FROM ledger)
    WHERE rn <= 50
),
latest AS (
    SELECT source_name, max(CASE WHEN status = 'succeeded' THEN run_id END) AS latest_run_id
    FROM recent_runs GROUP BY source_name
),
latest_runs AS (
    SELECT sh.name AS source_name, la.latest_run_id,
           (SELECT max(l.run_id) FROM ledger l
            WHERE l.source_name = sh.name AND l.status = 'succeeded' AND l.run_id < la.latest_run_id) AS previous_run_id
    FROM shops sh LEFT JOIN latest la ON la.source_name = sh.name
),
new_ids AS (
    SELECT DISTINCT c.source_name, c.external_id, lr.latest_run_id AS scrape_run_id
    FROM latest_runs lr
    JOIN product_snapshots c ON c.source_name = lr.source_name AND c.scrape_run_id = lr.latest_run_id
    WHERE lr.previous_run_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM product_snapshots p
                      WHERE p.source_name = lr.source_name AND p.scrape_run_id = lr.previous_run_id
                        AND p.external_id = c.external_id)
),
new_products AS (
    SELECT * FROM (
        SELECT lp.source_name, lp.external_id, lp.product_name, lp.category, lp.product_url, lp.currency,
               lp.effective_price, lp.is_discounted, lp.availability_group, lp.scrape_date, lp.scrape_run_id,
               CAST(row_number() OVER (PARTITION BY lp.source_name ORDER BY lp.product_name, lp.external_id)
                    AS INTEGER) AS rank
        FROM latest_products lp
        WHERE (lp.source_name, lp.external_id) IN (SELECT source_name, external_id FROM new_ids))
    WHERE rank <= 20
)
SELECT * FROM new_products
