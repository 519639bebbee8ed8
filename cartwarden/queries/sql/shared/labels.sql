-- Whether each order's last decisive review found fraud.
SELECT order_id, outcome = 'fraud' AS confirmed
FROM order_reviews
WHERE outcome IN ('fraud', 'legit')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
