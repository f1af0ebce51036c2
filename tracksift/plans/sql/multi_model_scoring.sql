-- Score of every model for every row.
SELECT r.row_id, m.model_id,
       CASE WHEN r.features IS NOT NULL AND len(r.features) = len(m.coef) THEN
            list_reduce(list_transform(list_zip(r.features, m.coef), lambda q: CAST(q[1] AS DOUBLE) * CAST(q[2] AS DOUBLE)), lambda a, b: a + b) + CAST(m.intercept AS DOUBLE)
       END AS prediction
FROM score_rows r, linear_models m
