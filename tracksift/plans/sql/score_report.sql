-- Per model: counted rows, target sum, prediction sum, sum of squared errors.
WITH p AS (
  SELECT m.model_id, CAST(r.target AS DOUBLE) AS y,
         CASE WHEN r.features IS NOT NULL AND len(r.features) = len(m.coef) THEN
              list_reduce(list_transform(list_zip(r.features, m.coef), lambda q: CAST(q[1] AS DOUBLE) * CAST(q[2] AS DOUBLE)), lambda a, b: a + b) + CAST(m.intercept AS DOUBLE)
         END AS prediction
  FROM score_rows r, linear_models m)
SELECT model_id, CAST(count(*) AS BIGINT) AS n, sum(y) AS sum_y, sum(prediction) AS sum_pred,
       sum((y - prediction) * (y - prediction)) AS sse
FROM p WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND y IS NOT NULL GROUP BY model_id
