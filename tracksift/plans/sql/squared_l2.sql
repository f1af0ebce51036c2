-- Squared distance of each valid test image to the valid training image of lowest id.
WITH tr AS (SELECT DISTINCT image_id, pixels, label FROM train_images WHERE pixels IS NOT NULL AND len(pixels) = 64), te AS (SELECT DISTINCT query_id, pixels FROM test_images WHERE pixels IS NOT NULL AND len(pixels) = 64),
r AS (SELECT pixels FROM tr ORDER BY image_id LIMIT 1)
SELECT te.query_id,
       list_reduce(list_transform(list_zip(te.pixels, r.pixels), lambda q: CAST((q[1] - q[2]) * (q[1] - q[2]) AS DOUBLE)), lambda x, y: x + y) AS d2
FROM te, r
