-- Portuguese and English category names.
SELECT product_category_name, product_category_name_english AS category_name_english FROM category_translation
