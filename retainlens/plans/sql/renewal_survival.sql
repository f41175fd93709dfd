WITH numbered AS (
  SELECT renewed, year(min(term_start) OVER (PARTITION BY member_id)) AS cohort_year,
    row_number() OVER (PARTITION BY member_id ORDER BY term_start, term_id) AS term_number
  FROM (SELECT DISTINCT * FROM renewals)),
rates AS (
  SELECT cohort_year, term_number, count(*) AS decided, sum(renewed) AS renewed
  FROM numbered WHERE renewed IS NOT NULL GROUP BY ALL)
SELECT r.cohort_year, r.term_number, r.decided, r.renewed, r.renewed / r.decided AS renewal_rate,
  (SELECT product(e.renewed / e.decided) FROM rates e
   WHERE e.cohort_year = r.cohort_year AND e.term_number <= r.term_number) AS survival
FROM rates r
