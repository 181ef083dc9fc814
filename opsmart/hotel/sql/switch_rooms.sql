WITH parties AS (
    SELECT trip_id, count(DISTINCT person_id) AS travellers
    FROM (SELECT trip_id, unnest(guests) AS guest FROM trips)
    JOIN people ON email = guest.email AND kind = 'customer'
    GROUP BY trip_id
),
vetted AS (
    SELECT DISTINCT
        seq,
        trips.trip_id,
        trips.room_id,
        request.asset_id AS wanted,
        CASE
            WHEN trips.trip_id IS NULL THEN 'no_trip'
            WHEN request.asset_id IS NOT NULL AND target.asset_id IS NULL THEN 'invalid'
            WHEN booked.site_id <> target.site_id THEN 'Target room is in another hotel!'
            WHEN travellers > target.beds THEN 'Not enough beds in target room!'
            ELSE 'accepted'
        END AS outcome
    FROM requests request
    LEFT JOIN trips ON trips.trip_id = request.trip_id
    LEFT JOIN parties ON parties.trip_id = request.trip_id
    LEFT JOIN assets booked ON booked.asset_id = trips.room_id AND booked.kind = 'room'
    LEFT JOIN assets target ON target.asset_id = request.asset_id AND target.kind = 'room'
    WHERE request.kind = 'switch_room'
),
winners AS (
    FROM vetted WHERE outcome = 'accepted' QUALIFY seq = max(seq) OVER (PARTITION BY trip_id)
)
SELECT vetted.seq, vetted.outcome, if(winners.seq IS NULL, vetted.room_id, winners.wanted) AS final_room_id
FROM vetted
LEFT JOIN winners USING (trip_id)
