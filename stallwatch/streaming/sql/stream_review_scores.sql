SELECT staged.*,
       (SELECT max(review_answer_timestamp) FROM order_reviews WHERE order_id IS NOT DISTINCT FROM staged.order_id)
           AS last_answered_at
FROM stg_reviews AS staged
