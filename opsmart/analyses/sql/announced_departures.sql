SELECT DISTINCT
    seq,
    try_cast(payload AS JSON) ->> 'departure_time' AS written,
    try_strptime(
        regexp_extract(
            regexp_replace(written, ' +', ' ', 'g'),
            '^(\d{8}|\d{4}-\d\d-\d\d( \d\d?:\d\d [AP]M| \d\d:\d\d:\d\d\.\d{3})?)$'
        ),
        ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %H:%M:%S.%g']
    ) AS departure_time
FROM requests
WHERE kind = 'insert_flight'
