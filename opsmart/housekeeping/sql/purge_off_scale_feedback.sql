SELECT * FROM feedbacks WHERE rate IS NULL OR rate BETWEEN 0 AND 10
