-- uses: snapshot
WITH s AS (
  SELECT avg(CASE WHEN has_credit_card = 1 THEN CAST(churned AS DOUBLE) END) AS c1,
         avg(CASE WHEN has_credit_card = 0 THEN CAST(churned AS DOUBLE) END) AS c0,
         coalesce(avg(CASE WHEN visit_frequency = 'high' THEN CAST(churned AS DOUBLE) END), 0.0) AS h,
         avg(CASE WHEN visit_frequency = 'low' THEN CAST(churned AS DOUBLE) END) AS l
  FROM snapshot_members)
SELECT CASE WHEN c1 IS NOT NULL AND c0 IS NOT NULL AND c0 <> 1 THEN (1 - c1) / (1 - c0) - 1 END
         AS card_lift,
       CASE WHEN l IS NOT NULL AND l <> 1 THEN (1 - h) / (1 - l) - 1 END AS visit_lift
FROM s
