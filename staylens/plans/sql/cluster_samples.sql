-- The three members of each cluster with the most reviews.
WITH m AS (SELECT DISTINCT ON (comment) comment, cluster_id FROM comment_clusters ORDER BY comment),
n AS (SELECT comments AS comment, count(*) AS reviews FROM (SELECT DISTINCT * FROM reviews) GROUP BY comments),
j AS (SELECT m.cluster_id, m.comment, coalesce(n.reviews, 0) AS reviews FROM m LEFT JOIN n ON m.comment = n.comment),
k AS (SELECT cluster_id, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY reviews DESC, comment) AS INTEGER) AS rank,
      comment, CAST(reviews AS BIGINT) AS reviews FROM j)
SELECT * FROM k WHERE rank <= 3
