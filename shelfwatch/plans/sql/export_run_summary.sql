-- The newest runs of each shop in the twelve export columns.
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
run_summary AS (
    -- durations and rates rounded half up with integer arithmetic
    SELECT * FROM (
        SELECT run_id AS scrape_run_id, source_name, status, status = 'succeeded' AS success_flag,
               started_at, finished_at,
               CASE WHEN finished_at IS NULL THEN NULL
                    ELSE sign(epoch_us(finished_at) - epoch_us(started_at))
                         * ((abs(epoch_us(finished_at) - epoch_us(started_at)) + 5000) // 10000) / 100.0
               END AS duration_seconds,
               records_fetched, records_inserted,
               CASE WHEN records_fetched = 0 THEN NULL
                    ELSE sign(records_inserted) * sign(records_fetched)
                         * ((20000 * abs(records_inserted) + abs(records_fetched)) // (2 * abs(records_fetched))) / 10000.0
               END AS insert_rate,
               error_message,
               CAST(row_number() OVER (PARTITION BY source_name ORDER BY run_id DESC) AS INTEGER) AS rank
        FROM ledger)
    WHERE rank <= 50
)
SELECT scrape_run_id, source_name, status, success_flag, started_at, finished_at, duration_seconds,
       records_fetched, records_inserted, insert_rate, insert_rate AS validity_rate, error_message, rank
FROM run_summary
