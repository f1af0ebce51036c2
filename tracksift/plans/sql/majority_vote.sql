-- Most frequent label among the 5 PQ neighbours; ties to the farthest group.
WITH tr AS (SELECT DISTINCT image_id, pixels, label FROM train_images WHERE pixels IS NOT NULL AND len(pixels) = 64), te AS (SELECT DISTINCT query_id, pixels FROM test_images WHERE pixels IS NOT NULL AND len(pixels) = 64),
cb AS (SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS c, pixels FROM (SELECT * FROM tr ORDER BY image_id LIMIT 16)),
cp AS (SELECT cb.c, CAST(j AS INTEGER) AS j, cb.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM cb, range(8) t(j)),
tp AS (SELECT tr.image_id, tr.label, CAST(j AS INTEGER) AS j, tr.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM tr, range(8) t(j)),
td AS (SELECT a.image_id, a.label, a.j, cp.c, list_reduce(list_transform(list_zip(a.piece, cp.piece), lambda q: CAST((q[1] - q[2]) * (q[1] - q[2]) AS DOUBLE)), lambda x, y: x + y) AS d FROM tp a JOIN cp ON a.j = cp.j),
tc AS (SELECT image_id, label, j, arg_min(c, d * 16 + c) AS c FROM td GROUP BY image_id, label, j),
qp AS (SELECT te.query_id, CAST(j AS INTEGER) AS j, te.pixels[8 * j + 1 : 8 * j + 8] AS piece FROM te, range(8) t(j)),
qd AS (SELECT a.query_id, a.j, cp.c, list_reduce(list_transform(list_zip(a.piece, cp.piece), lambda q: CAST((q[1] - q[2]) * (q[1] - q[2]) AS DOUBLE)), lambda x, y: x + y) AS d FROM qp a JOIN cp ON a.j = cp.j),
dist AS (SELECT qd.query_id, tc.image_id, tc.label, sum(qd.d) AS distance
         FROM qd JOIN tc ON qd.j = tc.j AND qd.c = tc.c GROUP BY qd.query_id, tc.image_id, tc.label),
nb AS (SELECT * FROM (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, image_id) AS INTEGER) AS rank,
                           image_id, label, distance FROM dist) WHERE rank <= 5),
v AS (SELECT query_id, label, count(*) AS votes, min(rank) AS best_rank FROM nb GROUP BY query_id, label)
SELECT query_id, CAST(arg_max(label, votes * 100 + best_rank) AS INTEGER) AS predicted_label FROM v GROUP BY query_id
