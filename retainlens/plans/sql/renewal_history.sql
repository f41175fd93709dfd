-- uses: tx
WITH terms AS (
  SELECT DISTINCT *, term_end - 30 AS as_of FROM renewals
  WHERE term_end - 30 BETWEEN DATE '2022-07-01' AND DATE '2025-01-01'),
figures AS (
  SELECT t.term_id, t.member_id, t.as_of, t.renewed,
    max(CASE WHEN c.amount > 0 THEN CAST(c.txn_ts AS DATE) END) AS last_visit,
    count(CASE WHEN c.amount > 0 AND CAST(c.txn_ts AS DATE) >= t.as_of - 365 THEN 1 END) AS visits,
    coalesce(sum(CASE WHEN CAST(c.txn_ts AS DATE) >= t.as_of - 365
                      THEN CAST(c.amount AS DECIMAL(18, 2)) END), 0) AS spend
  FROM terms t JOIN tx_clean c ON c.member_id = t.member_id AND CAST(c.txn_ts AS DATE) < t.as_of
  GROUP BY ALL)
SELECT f.term_id, f.member_id, f.as_of, coalesce(a.has_credit_card, 0) AS has_credit_card,
  date_diff('day', f.last_visit, f.as_of) AS recency_days, f.visits AS frequency_annual,
  CAST(f.spend AS DOUBLE) AS monetary_annual,
  CASE WHEN f.visits < 6 THEN 'low' WHEN f.visits < 20 THEN 'medium' ELSE 'high' END
    AS visit_frequency,
  1 - f.renewed AS churned
FROM figures f LEFT JOIN member_accounts a USING (member_id) WHERE f.last_visit IS NOT NULL
