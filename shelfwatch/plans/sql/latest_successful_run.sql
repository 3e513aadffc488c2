-- Per shop: newest successful run among its fifty newest runs, the successful run before it.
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
)
SELECT source_name, latest_run_id, previous_run_id, previous_run_id IS NULL AS baseline_mode
FROM latest_runs
