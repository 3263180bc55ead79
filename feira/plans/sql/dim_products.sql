-- Every product with whole counts and a category.
SELECT product_id, coalesce(product_category_name, 'unknown') AS category_name,
    TRY_CAST(round(product_name_lenght) AS BIGINT) AS name_length,
    TRY_CAST(round(product_description_lenght) AS BIGINT) AS description_length,
    TRY_CAST(round(product_photos_qty) AS BIGINT) AS photos_quantity,
    product_weight_g AS weight_g, product_length_cm AS length_cm, product_height_cm AS height_cm,
    product_width_cm AS width_cm
FROM products
