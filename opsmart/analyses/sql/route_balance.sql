WITH routes (leaves, lands, flown) AS (
    SELECT origin_airport_id, destination_airport_id, count(*) FROM flights GROUP BY ALL
)
SELECT
    there.leaves AS origin_airport_id,
    there.lands AS destination_airport_id,
    there.flown AS outbound,
    coalesce(back.flown, 0) AS inbound
FROM routes there
LEFT JOIN routes back ON back.leaves = there.lands AND back.lands = there.leaves
WHERE there.leaves IS NOT NULL AND there.lands IS NOT NULL
