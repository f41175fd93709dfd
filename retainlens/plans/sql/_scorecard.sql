-- block: z-scores, fixed-centre clusters, names and scorecard over "rfm_scored" (scorecard)
z_stats AS (
  SELECT avg(recency_days) AS mr, stddev_pop(recency_days) AS sr,
         avg(frequency_annual) AS mf, stddev_pop(frequency_annual) AS sf,
         avg(monetary_annual) AS mm, stddev_pop(monetary_annual) AS sm
  FROM rfm_scored),
z AS (
  SELECT r.*,
    CASE WHEN sr = 0 THEN 0.0 ELSE (recency_days - mr) / sr END AS z_recency,
    CASE WHEN sf = 0 THEN 0.0 ELSE (frequency_annual - mf) / sf END AS z_frequency,
    CASE WHEN sm = 0 THEN 0.0 ELSE (monetary_annual - mm) / sm END AS z_monetary
  FROM rfm_scored r, z_stats),
dist AS (
  SELECT *,
    (z_recency - 2.0) * (z_recency - 2.0) + (z_frequency + 1.2) * (z_frequency + 1.2)
      + (z_monetary + 1.0) * (z_monetary + 1.0) AS d0,
    (z_recency - 0.0) * (z_recency - 0.0) + (z_frequency + 0.5) * (z_frequency + 0.5)
      + (z_monetary + 0.5) * (z_monetary + 0.5) AS d1,
    (z_recency + 0.5) * (z_recency + 0.5) + (z_frequency - 0.0) * (z_frequency - 0.0)
      + (z_monetary - 0.0) * (z_monetary - 0.0) AS d2,
    (z_recency + 0.5) * (z_recency + 0.5) + (z_frequency - 0.8) * (z_frequency - 0.8)
      + (z_monetary - 0.8) * (z_monetary - 0.8) AS d3,
    (z_recency + 0.7) * (z_recency + 0.7) + (z_frequency - 2.0) * (z_frequency - 2.0)
      + (z_monetary - 2.0) * (z_monetary - 2.0) AS d4
  FROM z),
clustered AS (
  SELECT *,
    CAST(CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 AND d0 <= d4 THEN 0
              WHEN d1 <= d2 AND d1 <= d3 AND d1 <= d4 THEN 1
              WHEN d2 <= d3 AND d2 <= d4 THEN 2
              WHEN d3 <= d4 THEN 3 ELSE 4 END AS INTEGER) AS cluster
  FROM dist),
naming AS (
  SELECT cluster, count(*) AS members, avg(RFM_Score) AS mean_rfm,
         list_extract(['Hibernating', 'At Risk', 'Potential', 'Loyal', 'Champions'],
                      CAST(row_number() OVER (ORDER BY avg(RFM_Score), cluster) AS INTEGER))
           AS segment
  FROM clustered GROUP BY cluster),
scorecard AS (
  SELECT c.member_id, c.has_credit_card, c.visit_frequency, c.recency_days,
         c.frequency_annual, c.monetary_annual, c.member_tier, c.churned, c.RFM_Score,
         c.cluster, n.segment,
         round_even(least(greatest(
           0.50::DOUBLE - 0.30::DOUBLE * c.has_credit_card
           + 0.35::DOUBLE * CAST(c.visit_frequency = 'low' AS DOUBLE)
           - 0.32::DOUBLE * CAST(c.visit_frequency = 'high' AS DOUBLE)
           - 0.10::DOUBLE * least(greatest(c.z_monetary, -2.0::DOUBLE), 2.0::DOUBLE),
           0.02::DOUBLE), 0.98::DOUBLE) * 1000000, 0) / 1000000 AS churn_probability
  FROM clustered c JOIN naming n ON c.cluster = n.cluster),
scored AS (
  SELECT *, CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS churn_predicted
  FROM scorecard),
scored_cut AS (SELECT round(quantile_cont(monetary_annual, 0.85), 6) AS p85 FROM scored)
