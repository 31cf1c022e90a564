-- Venue category of every distinct (title, category): forced restaurant, online, snack, feed category, default.
WITH p AS (SELECT DISTINCT title, category FROM feed_records WHERE title IS NOT NULL),
h AS (
  SELECT p.title, p.category,
         bool_or(v.vocab = 'forced_restaurant') AS forced,
         bool_or(v.vocab = 'online') AS online,
         bool_or(v.vocab = 'snack') AS snack
  FROM p JOIN vocab_terms v
    ON v.vocab IN ('forced_restaurant', 'online', 'snack')
   AND contains(upper(strip_accents(p.title)), upper(strip_accents(v.term)))
  GROUP BY p.title, p.category)
SELECT p.title, p.category,
       CASE WHEN h.forced THEN 'Restaurante' WHEN h.online THEN 'Online' WHEN h.snack THEN 'Antojo'
            WHEN p.category IS NOT NULL THEN p.category ELSE 'Restaurante' END AS venue_category
FROM p LEFT JOIN h ON p.title = h.title AND p.category IS NOT DISTINCT FROM h.category
