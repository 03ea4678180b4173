-- uses: showings, listed_items
WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY key_word) AS size
    FROM (SELECT DISTINCT key_word, id FROM showings JOIN listed_items ON ltrim(item_id, '0') = digits
          WHERE showings.pt BETWEEN 20240125 AND 20240722)
)
SELECT a.key_word AS word_a, b.key_word AS word_b,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM member a JOIN member b ON a.id = b.id AND a.key_word < b.key_word
GROUP BY 1, 2
HAVING jaccard >= 0.5
