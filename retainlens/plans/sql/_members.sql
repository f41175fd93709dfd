-- block: validated members from the CRM export (snapshot_checked, snapshot_members)
snap_norm AS (
  SELECT upper(regexp_replace(member_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS member_id,
         * EXCLUDE (member_code)
  FROM (SELECT DISTINCT * FROM member_snapshot)),
snap_latest AS (
  SELECT s.*, count(*) OVER (PARTITION BY s.member_id) AS n_rows
  FROM snap_norm s
  JOIN (SELECT member_id, max(exported_at) AS latest_at FROM snap_norm GROUP BY member_id) l
    ON s.member_id = l.member_id AND s.exported_at = l.latest_at),
snapshot_checked AS (
  SELECT *,
    lower(regexp_replace(visit_frequency, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS band_norm,
    lower(regexp_replace(member_tier, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS tier_norm,
    CASE
      WHEN n_rows > 1 THEN 'conflict'
      WHEN join_date IS NULL OR has_credit_card IS NULL OR visit_frequency IS NULL
        OR recency_days IS NULL OR frequency_annual IS NULL OR monetary_annual IS NULL
        OR avg_transaction_value IS NULL OR member_tier IS NULL OR churned IS NULL THEN 'null'
      WHEN lower(regexp_replace(visit_frequency, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))
        NOT IN ('low', 'medium', 'high') THEN 'bad_band'
      WHEN lower(regexp_replace(member_tier, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))
        NOT IN ('gold', 'silver', 'bronze') THEN 'bad_tier'
      WHEN has_credit_card NOT IN (0, 1) OR churned NOT IN (0, 1) THEN 'bad_flag'
      WHEN recency_days < 0 OR frequency_annual < 0 OR monetary_annual < 0
        OR avg_transaction_value < 0 THEN 'negative'
    END AS reason
  FROM snap_latest),
snapshot_members AS (
  SELECT member_id, join_date, has_credit_card, band_norm AS visit_frequency, recency_days,
         frequency_annual, monetary_annual, avg_transaction_value,
         CASE tier_norm WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' ELSE 'Bronze' END
           AS member_tier,
         churned
  FROM snapshot_checked WHERE reason IS NULL)
