WITH first_calls AS (
    SELECT trip_id, arg_min(sent_at, seq)::DATE AS sent_on FROM requests WHERE kind = 'delete_trip' GROUP BY trip_id
)
SELECT
    trip_id,
    coalesce(trips.cancel_date, sent_on) AS cancel_date,
    trips.cancel_date IS NULL AND sent_on IS NOT NULL AS newly_cancelled
FROM trips
LEFT JOIN first_calls USING (trip_id)
