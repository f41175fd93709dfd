-- block: RFM scores over the relation "members" (rfm)
rfm_stats AS (
  SELECT count(*) AS n,
         round(quantile_cont(recency_days, 0.2), 6) AS e20,
         round(quantile_cont(recency_days, 0.4), 6) AS e40,
         round(quantile_cont(recency_days, 0.6), 6) AS e60,
         round(quantile_cont(recency_days, 0.8), 6) AS e80
  FROM members),
rfm_ranked AS (
  SELECT m.*,
         row_number() OVER (ORDER BY frequency_annual, member_id) AS freq_rank,
         row_number() OVER (ORDER BY monetary_annual, member_id) AS spend_rank
  FROM members m),
rfm AS (
  SELECT r.*,
    CAST(5 - (CAST(recency_days > e20 AS INTEGER) + CAST(recency_days > e40 AS INTEGER)
              + CAST(recency_days > e60 AS INTEGER) + CAST(recency_days > e80 AS INTEGER))
         AS INTEGER) AS R,
    CAST(CASE WHEN n = 1 THEN 1
              ELSE greatest(1, (5 * (freq_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F,
    CAST(CASE WHEN n = 1 THEN 1
              ELSE greatest(1, (5 * (spend_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M
  FROM rfm_ranked r, rfm_stats),
rfm_scored AS (SELECT *, CAST(R + F + M AS INTEGER) AS RFM_Score FROM rfm)
