-- One alert summary row per shop; the report time is the latest moment the run ledger records.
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
matched AS (
    SELECT c.id AS current_snapshot_id, p.id AS previous_snapshot_id, c.scrape_run_id, c.source_name,
           c.external_id, c.product_name, c.currency,
           coalesce(p.sale_price, p.listed_price) AS previous_price,
           coalesce(c.sale_price, c.listed_price) AS current_price,
           c.scraped_at AS changed_at
    FROM pairs r
    JOIN product_snapshots c ON c.source_name = r.source_name AND c.scrape_run_id = r.run_id
    JOIN previous_side p
      ON p.source_name = r.source_name AND p.scrape_run_id = r.previous_run_id AND p.external_id = c.external_id
    WHERE r.status = 'succeeded'
      AND c.currency = p.currency
      AND coalesce(c.sale_price, c.listed_price) <> coalesce(p.sale_price, p.listed_price)
),
events AS (
    -- percentage in hundredths, rounded half up with integer cents (no binary floats)
    SELECT current_snapshot_id, previous_snapshot_id, scrape_run_id, source_name, external_id, product_name,
           currency, previous_price, current_price,
           CAST(abs(current_price - previous_price) AS DECIMAL(12,2)) AS absolute_difference,
           CASE WHEN previous_price = 0 THEN NULL
                ELSE CAST(CAST((20000 * CAST(abs(current_price - previous_price) * 100 AS HUGEINT)
                                + CAST(previous_price * 100 AS HUGEINT))
                               // (2 * CAST(previous_price * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01
                          AS DECIMAL(18,2))
           END AS percentage_difference,
           changed_at
    FROM matched
),
recent AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY source_name
                                          ORDER BY changed_at DESC, current_snapshot_id DESC) AS INTEGER) AS rank
        FROM events)
    WHERE rank <= 50
),
processed AS (
    SELECT source_name, external_id, product_name, currency, previous_price, current_price,
           absolute_difference, percentage_difference,
           CASE WHEN current_price > previous_price THEN 'increase'
                WHEN current_price < previous_price THEN 'decrease'
                ELSE 'unchanged' END AS change_direction,
           CASE WHEN percentage_difference IS NULL THEN 'unknown'
                WHEN percentage_difference < 5 THEN '0-5%'
                WHEN percentage_difference < 15 THEN '5-15%'
                ELSE '15%+' END AS change_bucket,
           CASE WHEN percentage_difference IS NULL THEN 'unknown'
                WHEN percentage_difference < 5 THEN 'minor'
                WHEN percentage_difference < 15 THEN 'moderate'
                ELSE 'major' END AS change_magnitude,
           current_price > previous_price AS is_price_increase,
           current_price < previous_price AS is_price_decrease,
           changed_at,
           CAST(timezone('UTC', changed_at) AS DATE) AS changed_date,
           scrape_run_id, current_snapshot_id, rank
    FROM recent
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
),
top_changes AS (
    SELECT * FROM (
        SELECT source_name, row_number() OVER (PARTITION BY source_name
            ORDER BY coalesce(percentage_difference, 0) DESC, changed_at DESC, current_snapshot_id DESC) AS r
        FROM processed) WHERE r <= 20
),
price_drops AS (
    SELECT * FROM (
        SELECT source_name, row_number() OVER (PARTITION BY source_name
            ORDER BY coalesce(percentage_difference, 0) DESC, changed_at DESC, current_snapshot_id DESC) AS r
        FROM processed WHERE change_direction = 'decrease') WHERE r <= 20
),
major_increases AS (
    SELECT * FROM (
        SELECT source_name, row_number() OVER (PARTITION BY source_name
            ORDER BY coalesce(percentage_difference, 0) DESC, changed_at DESC, current_snapshot_id DESC) AS r
        FROM processed WHERE is_price_increase AND coalesce(percentage_difference, 0) >= 15) WHERE r <= 20
),
counts AS (
    SELECT 'latest_products_processed' AS dataset, source_name FROM latest_products
    UNION ALL SELECT 'price_changes_processed', source_name FROM processed
    UNION ALL SELECT 'run_summary_processed', source_name FROM run_summary
    UNION ALL SELECT 'alert_top_changes', source_name FROM top_changes
    UNION ALL SELECT 'alert_price_drops', source_name FROM price_drops
    UNION ALL SELECT 'alert_major_increases', source_name FROM major_increases
    UNION ALL SELECT 'alert_new_products', source_name FROM new_products
)
SELECT lr.source_name,
       (SELECT max(greatest(created_at, finished_at)) FROM run_log) AS generated_at,
       lr.latest_run_id AS latest_successful_run_id,
       lr.previous_run_id AS previous_successful_run_id,
       lr.previous_run_id IS NULL AS baseline_mode,
       CAST(15 AS DECIMAL(5,2)) AS major_increase_threshold_pct,
       (SELECT count(*) FROM counts c WHERE c.source_name = lr.source_name AND c.dataset = 'latest_products_processed') AS total_current_products,
       (SELECT count(*) FROM counts c WHERE c.source_name = lr.source_name AND c.dataset = 'price_changes_processed') AS total_price_changes,
       (SELECT count(*) FROM counts c WHERE c.source_name = lr.source_name AND c.dataset = 'alert_top_changes') AS top_price_changes_count,
       (SELECT count(*) FROM counts c WHERE c.source_name = lr.source_name AND c.dataset = 'alert_price_drops') AS price_drops_count,
       (SELECT count(*) FROM counts c WHERE c.source_name = lr.source_name AND c.dataset = 'alert_major_increases') AS major_increases_count,
       (SELECT count(*) FROM counts c WHERE c.source_name = lr.source_name AND c.dataset = 'alert_new_products') AS new_products_count
FROM latest_runs lr
