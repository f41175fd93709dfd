-- uses: members_snapshot rfm
SELECT CAST(e20 AS DOUBLE) AS e20, CAST(e40 AS DOUBLE) AS e40, CAST(e60 AS DOUBLE) AS e60,
       CAST(e80 AS DOUBLE) AS e80
FROM rfm_stats
