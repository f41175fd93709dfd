-- uses: snapshot
SELECT m.member_id, m.monetary_annual,
       CASE WHEN m.monetary_annual > c.p85 THEN 'Gold' WHEN m.monetary_annual > c.p50 THEN 'Silver'
            ELSE 'Bronze' END AS tier
FROM snapshot_members m,
     (SELECT round(quantile_cont(monetary_annual, 0.5), 6) AS p50,
             round(quantile_cont(monetary_annual, 0.85), 6) AS p85 FROM snapshot_members) c
