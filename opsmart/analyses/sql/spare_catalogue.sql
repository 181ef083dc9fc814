SELECT asset_id AS spare_id, code AS serial_number, price, lookups.name AS vendor_name
FROM assets
LEFT JOIN lookups ON lookup_id = supplier_id AND lookups.kind = 'vendor'
WHERE assets.kind = 'spare'
