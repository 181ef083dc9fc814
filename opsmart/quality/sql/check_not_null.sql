WITH gaps (entity, row_id, column_name) AS (
    SELECT kind, person_id, unnest([
        if(first_name IS NULL, 'first_name', NULL),
        if(last_name IS NULL, 'last_name', NULL),
        if(birth_date IS NULL, 'birth_date', NULL),
        if(username IS NULL, 'username', NULL)
    ]) FROM people WHERE kind = 'customer'
    UNION ALL SELECT kind, person_id, 'department_id' FROM people WHERE kind = 'employee' AND department_id IS NULL
    UNION ALL SELECT kind, asset_id, 'name' FROM assets WHERE kind = 'hotel' AND name IS NULL
    UNION ALL SELECT kind, asset_id, 'town_id' FROM assets WHERE kind IN ('hotel', 'office') AND town_id IS NULL
    UNION ALL SELECT kind, asset_id, 'price' FROM assets WHERE kind = 'room' AND price IS NULL
    UNION ALL SELECT kind, asset_id, 'room_type' FROM assets WHERE kind = 'room' AND room_type IS NULL
    UNION ALL SELECT kind, asset_id, 'beds' FROM assets WHERE kind = 'room' AND beds IS NULL
    UNION ALL SELECT kind, asset_id, 'model_id' FROM assets WHERE kind = 'vehicle' AND model_id IS NULL
    UNION ALL SELECT kind, asset_id, 'site_id' FROM assets WHERE kind = 'vehicle' AND site_id IS NULL
)
SELECT * FROM gaps WHERE column_name IS NOT NULL
