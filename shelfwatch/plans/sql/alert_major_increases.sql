-- Per shop, the twenty largest increases of at least 15 percent among its fifty most recent events.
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
)
SELECT * FROM (
    SELECT source_name, external_id, product_name, currency, previous_price, current_price,
       absolute_difference, percentage_difference, change_direction, change_bucket, change_magnitude, changed_date,
           CAST(row_number() OVER (PARTITION BY source_name
                                   ORDER BY coalesce(percentage_difference, 0) DESC, changed_at DESC,
                                            current_snapshot_id DESC) AS INTEGER) AS rank
    FROM processed
    WHERE is_price_increase AND coalesce(percentage_difference, 0) >= 15)
WHERE rank <= 20
