SELECT DISTINCT feedback_id, product_id, description FROM feedbacks WHERE description ILIKE '%fresh%'
