-- Pieces of width 12 (the last 16) of each valid training image, m = 5.
WITH tr AS (SELECT DISTINCT image_id, pixels, label FROM train_images WHERE pixels IS NOT NULL AND len(pixels) = 64)
SELECT image_id, CAST(j AS INTEGER) AS subspace,
       pixels[12 * j + 1 : CASE WHEN j = 4 THEN 64 ELSE 12 * j + 12 END] AS piece
FROM tr, range(5) t(j)
