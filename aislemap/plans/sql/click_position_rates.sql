-- uses: result_slots
SELECT position, count(*) AS n_slots, count(*) FILTER (clicked) AS n_clicked,
       n_clicked / n_slots AS click_rate
FROM result_slots
GROUP BY position
