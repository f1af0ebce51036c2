-- Exact 5-NN label vote on full vectors; ties to the farthest group.
WITH tr AS (SELECT DISTINCT image_id, pixels, label FROM train_images WHERE pixels IS NOT NULL AND len(pixels) = 64), te AS (SELECT DISTINCT query_id, pixels FROM test_images WHERE pixels IS NOT NULL AND len(pixels) = 64),
dist AS (SELECT te.query_id, tr.image_id, tr.label,
                list_reduce(list_transform(list_zip(te.pixels, tr.pixels), lambda q: CAST((q[1] - q[2]) * (q[1] - q[2]) AS DOUBLE)), lambda x, y: x + y) AS distance
         FROM te, tr),
nb AS (SELECT * FROM (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, image_id) AS INTEGER) AS rank,
                           image_id, label, distance FROM dist) WHERE rank <= 5),
v AS (SELECT query_id, label, count(*) AS votes, min(rank) AS best_rank FROM nb GROUP BY query_id, label)
SELECT query_id, CAST(arg_max(label, votes * 100 + best_rank) AS INTEGER) AS predicted_label FROM v GROUP BY query_id
