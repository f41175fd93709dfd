-- uses: tx
SELECT txn_id, member_id, reason FROM (
  SELECT t.txn_id, t.member_id,
    CASE WHEN t.amount IS NULL THEN 'null_amount'
         WHEN t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
           THEN 'unknown_store'
         WHEN t.ingested_at < t.txn_ts THEN 'arrived_before_sale' END AS reason
  FROM tx_clean t)
WHERE reason IS NOT NULL
