-- uses: snapshot
SELECT round(quantile_cont(monetary_annual, 0.5), 6) AS p50,
       round(quantile_cont(monetary_annual, 0.85), 6) AS p85
FROM snapshot_members
