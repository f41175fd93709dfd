-- uses: tx
SELECT member_id, first_visit, last_visit, year_visits, year_spend, later_visits FROM activity
