SELECT id, title, price, category, description, image, rating.rate AS rating_rate, rating.count AS rating_count, tags,
    shipping.weight_kg AS shipping_weight_kg,
    shipping.box.length_cm AS shipping_box_length_cm,
    shipping.box.width_cm AS shipping_box_width_cm
FROM api_products
