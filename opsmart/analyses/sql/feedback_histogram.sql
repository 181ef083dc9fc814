SELECT given AS feedbacks, count(*) AS customers
FROM (
    SELECT count(DISTINCT feedback_id) AS given
    FROM feedbacks
    JOIN people ON person_id = customer_id AND kind = 'customer'
    GROUP BY customer_id
)
GROUP BY given
