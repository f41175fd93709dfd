-- uses: built
WITH decided AS (
  SELECT DISTINCT * FROM renewals
  WHERE term_end >= DATE '2024-07-01' AND term_end < DATE '2024-12-28' AND renewed IS NOT NULL),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY term_end DESC, term_id DESC) AS k
  FROM decided),
labels AS (
  SELECT member_id AS account_id, CASE WHEN renewed = 0 THEN 1 ELSE 0 END AS renewal_churned
  FROM picked WHERE k = 1)
SELECT l.renewal_churned, b.churned AS observed_churned, count(*) AS members
FROM built_members b JOIN labels l ON b.account_id = l.account_id
GROUP BY ALL
