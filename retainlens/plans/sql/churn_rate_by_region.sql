-- uses: built
SELECT coalesce(s.region, 'unknown') AS region, count(*) AS members,
       avg(CAST(b.churned AS DOUBLE)) AS churn_rate, avg(b.monetary_annual) AS avg_monetary
FROM built_members b LEFT JOIN stores s ON b.home_store_id = s.store_id
GROUP BY 1
