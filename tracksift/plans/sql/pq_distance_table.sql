-- Per test image, squared distances of its 8 pieces to the 16 centroids.
WITH tr AS (SELECT DISTINCT image_id, pixels, label FROM train_images WHERE pixels IS NOT NULL AND len(pixels) = 64), te AS (SELECT DISTINCT query_id, pixels FROM test_images WHERE pixels IS NOT NULL AND len(pixels) = 64),
cb AS (SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS c, pixels FROM (SELECT * FROM tr ORDER BY image_id LIMIT 16)),
cp AS (SELECT cb.c, CAST(j AS INTEGER) AS j, cb.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM cb, range(8) t(j)),
qp AS (SELECT te.query_id, CAST(j AS INTEGER) AS j, te.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM te, range(8) t(j)),
qd AS (SELECT a.query_id, a.j, cp.c, list_reduce(list_transform(list_zip(a.piece, cp.piece), lambda q: CAST((q[1] - q[2]) * (q[1] - q[2]) AS DOUBLE)), lambda x, y: x + y) AS d FROM qp a JOIN cp ON a.j = cp.j),
per_j AS (SELECT query_id, j, list(d ORDER BY c) AS row FROM qd GROUP BY query_id, j)
SELECT query_id, list(row ORDER BY j) AS lut FROM per_j GROUP BY query_id
