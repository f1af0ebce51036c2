-- Nearest-centroid codes against the codebook of the 16 lowest-id images.
WITH tr AS (SELECT DISTINCT image_id, pixels, label FROM train_images WHERE pixels IS NOT NULL AND len(pixels) = 64),
cb AS (SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS c, pixels FROM (SELECT * FROM tr ORDER BY image_id LIMIT 16)),
cp AS (SELECT cb.c, CAST(j AS INTEGER) AS j, cb.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM cb, range(8) t(j)),
tp AS (SELECT tr.image_id, tr.label, CAST(j AS INTEGER) AS j, tr.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM tr, range(8) t(j)),
td AS (SELECT a.image_id, a.label, a.j, cp.c, list_reduce(list_transform(list_zip(a.piece, cp.piece), lambda q: CAST((q[1] - q[2]) * (q[1] - q[2]) AS DOUBLE)), lambda x, y: x + y) AS d FROM tp a JOIN cp ON a.j = cp.j),
tc AS (SELECT image_id, label, j, arg_min(c, d * 16 + c) AS c FROM td GROUP BY image_id, label, j)
SELECT image_id, label, list(c ORDER BY j) AS codes FROM tc GROUP BY image_id, label
