-- block: receipts, latest-ingested version per txn_id (transactions_clean)
tx_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS version
  FROM pos_transactions),
tx_clean AS (
  SELECT txn_id, member_id, store_id, channel, txn_ts, amount, item_count,
         replace(lower(regexp_replace(tender, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), ' ', '_')
           AS tender,
         ingested_at
  FROM tx_ranked WHERE version = 1),
activity AS (
  SELECT member_id,
    min(CASE WHEN amount > 0 AND CAST(txn_ts AS DATE) < DATE '2024-07-01'
             THEN CAST(txn_ts AS DATE) END) AS first_visit,
    max(CASE WHEN amount > 0 AND CAST(txn_ts AS DATE) < DATE '2024-07-01'
             THEN CAST(txn_ts AS DATE) END) AS last_visit,
    count(*) FILTER (WHERE amount > 0 AND CAST(txn_ts AS DATE) >= DATE '2023-07-02'
                     AND CAST(txn_ts AS DATE) < DATE '2024-07-01') AS year_visits,
    coalesce(sum(CASE WHEN CAST(txn_ts AS DATE) >= DATE '2023-07-02'
                      AND CAST(txn_ts AS DATE) < DATE '2024-07-01'
                      THEN CAST(amount AS DECIMAL(18, 2)) END), 0)::DOUBLE AS year_spend,
    count(*) FILTER (WHERE amount > 0 AND CAST(txn_ts AS DATE) >= DATE '2024-07-01'
                     AND CAST(txn_ts AS DATE) < DATE '2024-12-28') AS later_visits
  FROM tx_clean WHERE member_id IS NOT NULL GROUP BY member_id)
