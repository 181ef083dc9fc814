WITH calls AS (
    SELECT DISTINCT
        seq,
        person_id,
        coalesce(amount NOT BETWEEN 0 AND 10, false)
        OR (person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM people WHERE kind = 'customer'))
        OR (asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets WHERE kind = 'product'))
            AS invalid
    FROM requests
    WHERE kind = 'send_feedback'
),
vetted AS (
    SELECT
        seq,
        CASE
            WHEN invalid THEN 'invalid'
            WHEN person_id IS NOT NULL
                AND (SELECT count(DISTINCT feedback_id) FROM feedbacks WHERE customer_id = person_id)
                + row_number() OVER (PARTITION BY person_id, invalid ORDER BY seq) > 3
                THEN 'You are limited to only 3 feedbacks per product!'
            ELSE 'accepted'
        END AS outcome
    FROM calls
)
SELECT
    seq,
    outcome,
    CASE WHEN outcome = 'accepted' THEN
        (SELECT coalesce(max(feedback_id), 0) FROM feedbacks)
        + row_number() OVER (PARTITION BY outcome ORDER BY seq)
    END AS feedback_id
FROM vetted
