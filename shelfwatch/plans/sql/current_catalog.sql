-- Latest stored snapshot of every product listed in a successful run, ranked by name then id.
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
)
SELECT *, CAST(row_number() OVER (PARTITION BY source_name ORDER BY product_name, external_id) AS INTEGER) AS rank
FROM catalog
