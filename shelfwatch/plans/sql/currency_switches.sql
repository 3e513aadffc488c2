-- Products whose currency differs from their snapshot in the shop's previous successful run.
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
pairs AS (
    SELECT source_name, run_id, status,
           max(CASE WHEN status = 'succeeded' THEN run_id END) OVER (
               PARTITION BY source_name ORDER BY run_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_run_id
    FROM ledger
),
previous_side AS (
    SELECT * FROM product_snapshots
    QUALIFY row_number() OVER (PARTITION BY source_name, scrape_run_id, external_id ORDER BY id DESC) = 1
),
switches AS (
    SELECT c.id AS current_snapshot_id, p.id AS previous_snapshot_id, c.scrape_run_id, c.source_name,
           c.external_id, c.product_name, p.currency AS previous_currency, c.currency,
           coalesce(p.sale_price, p.listed_price) AS previous_price,
           coalesce(c.sale_price, c.listed_price) AS current_price,
           c.scraped_at AS switched_at
    FROM pairs r
    JOIN product_snapshots c ON c.source_name = r.source_name AND c.scrape_run_id = r.run_id
    JOIN previous_side p
      ON p.source_name = r.source_name AND p.scrape_run_id = r.previous_run_id AND p.external_id = c.external_id
    WHERE r.status = 'succeeded'
      AND c.currency <> p.currency
)
SELECT * FROM switches
