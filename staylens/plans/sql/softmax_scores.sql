-- Rating probabilities of each score row; margins through a max-shifted softmax.
WITH s AS (SELECT request_id, model, rating_classes, rating_scores, is_margin,
  CASE WHEN len(rating_scores) = 1 AND len(rating_classes) = 2 THEN [-rating_scores[1], rating_scores[1]]
       ELSE rating_scores END AS m FROM request_scores),
e AS (SELECT *, list_transform(m, lambda x: exp(x - list_max(m))) AS ex FROM s)
SELECT request_id, model, rating_classes AS classes,
  CASE WHEN rating_scores IS NULL THEN NULL WHEN is_margin THEN list_transform(ex, lambda x: x / list_sum(ex))
       ELSE rating_scores END AS probs
FROM e
