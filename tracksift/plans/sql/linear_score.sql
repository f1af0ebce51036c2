-- Score of model 1 for every row, NULL for rows of the wrong width.
WITH m AS (SELECT coef, intercept FROM linear_models WHERE model_id = 1)
SELECT row_id, CASE WHEN features IS NOT NULL AND len(features) = len(m.coef) THEN list_reduce(list_transform(list_zip(features, m.coef), lambda q: CAST(q[1] AS DOUBLE) * CAST(q[2] AS DOUBLE)), lambda a, b: a + b) + CAST(m.intercept AS DOUBLE) END AS prediction
FROM score_rows, m
