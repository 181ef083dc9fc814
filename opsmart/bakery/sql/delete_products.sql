WITH products AS (
    SELECT
        asset_id AS product_id,
        EXISTS (FROM requests WHERE kind = 'delete_product' AND requests.asset_id = assets.asset_id) AS deleted,
        coalesce(len(ingredients), 0) AS links,
        (SELECT count(DISTINCT feedback_id) FROM feedbacks WHERE feedbacks.product_id = asset_id) AS given
    FROM assets
    WHERE kind = 'product'
)
SELECT
    product_id,
    deleted,
    if(deleted, 0, links) AS links_left,
    if(deleted, 0, given) AS feedbacks_left,
    if(deleted, given, 0) AS feedbacks_removed
FROM products
