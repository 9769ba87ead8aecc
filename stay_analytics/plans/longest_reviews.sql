-- Listings ranked by mean comment length over (review, listing row) pairs.
-- NULL comments are dropped; empty and all-space comments stay. Reviews of
-- unknown listings drop out in the join. Reviews are summed per listing
-- before the join, and each listings row carrying (id, name) adds its
-- listing's sums once, which equals pairing every review with every row.
WITH review_sums AS (
  SELECT listing_id,
         SUM(LENGTH(comments)) AS length_sum,
         COUNT(*)              AS comment_rows,
         COUNT(id)             AS id_rows
  FROM {reviews}
  WHERE comments IS NOT NULL
  GROUP BY listing_id
),
listing_rows AS (
  SELECT id, name, COUNT(*) AS copies
  FROM {listings}
  GROUP BY id, name
)
SELECT l.id                                                      AS listing_id,
       l.name                                                    AS name,
       SUM(s.length_sum * l.copies) / SUM(s.comment_rows * l.copies) AS average_comment_length,
       SUM(s.id_rows * l.copies)                                 AS reviews_count
FROM review_sums s
JOIN listing_rows l ON s.listing_id = l.id
GROUP BY l.id, l.name
HAVING SUM(s.id_rows * l.copies) >= :min_reviews
ORDER BY average_comment_length DESC, listing_id ASC, name ASC NULLS FIRST
LIMIT :k
