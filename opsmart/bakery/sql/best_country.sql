WITH means AS (
    SELECT
        country.name AS country_name,
        (((sum(rate) * 1000000)::BIGINT // count(rate)) * 0.000001)::DECIMAL(18, 6) AS feedback_rate
    FROM (SELECT DISTINCT * FROM feedbacks) feedback
    JOIN people customer ON customer.person_id = feedback.customer_id AND customer.kind = 'customer'
    JOIN lookups country ON country.lookup_id = customer.country_id AND country.kind = 'country'
    GROUP BY 1
)
SELECT * FROM means WHERE feedback_rate IS NOT DISTINCT FROM (SELECT max(feedback_rate) FROM means)
