-- uses: built
SELECT b.home_store_id AS store_id, s.store_name, s.region, count(*) AS members,
       sum(b.churned) AS churned, sum(b.churned) / count(*) AS churn_rate,
       avg(b.monetary_annual) AS avg_monetary
FROM built_members b JOIN stores s ON b.home_store_id = s.store_id
WHERE b.home_store_id IS NOT NULL
GROUP BY b.home_store_id, s.store_name, s.region
ORDER BY churn_rate DESC, members DESC, store_id
LIMIT 20
