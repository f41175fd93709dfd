-- block: members built from accounts and receipts as of 2024-07-01 (built_members)
built_pre AS (
  SELECT regexp_replace(a.member_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS member_id,
         coalesce(a.join_date, p.first_visit) AS join_date,
         CAST(coalesce(a.has_credit_card, 0) AS INTEGER) AS has_credit_card,
         CASE WHEN p.year_visits < 6 THEN 'low' WHEN p.year_visits < 20 THEN 'medium'
              ELSE 'high' END AS visit_frequency,
         CAST(DATE '2024-07-01' - p.last_visit AS INTEGER) AS recency_days,
         CAST(p.year_visits AS INTEGER) AS frequency_annual,
         p.year_spend AS monetary_annual,
         CASE WHEN p.year_visits > 0
              THEN round_even(p.year_spend / p.year_visits * 100, 0) / 100 ELSE 0.0 END
           AS avg_transaction_value,
         CASE WHEN p.later_visits > 0 THEN 0 ELSE 1 END AS churned,
         a.home_store_id, a.member_id AS account_id
  FROM activity p JOIN member_accounts a ON p.member_id = a.member_id
  WHERE p.last_visit IS NOT NULL),
built_cut AS (
  SELECT round(quantile_cont(monetary_annual, 0.5), 6) AS p50,
         round(quantile_cont(monetary_annual, 0.85), 6) AS p85 FROM built_pre),
built_members AS (
  SELECT member_id, join_date, has_credit_card, visit_frequency, recency_days,
         frequency_annual, monetary_annual, avg_transaction_value,
         CASE WHEN monetary_annual > p85 THEN 'Gold' WHEN monetary_annual > p50 THEN 'Silver'
              ELSE 'Bronze' END AS member_tier,
         churned, home_store_id, account_id
  FROM built_pre, built_cut)
