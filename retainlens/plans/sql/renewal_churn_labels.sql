WITH decided AS (
  SELECT DISTINCT * FROM renewals
  WHERE term_end >= DATE '2024-07-01' AND term_end < DATE '2024-12-28' AND renewed IS NOT NULL),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY term_end DESC, term_id DESC) AS k
  FROM decided)
SELECT member_id, term_id, term_end, CASE WHEN renewed = 0 THEN 1 ELSE 0 END AS churned
FROM picked WHERE k = 1
