SELECT
    id, title, if(isnan(price), NULL, price) AS price, description, category, image,
    if(isnan(rating.rate), NULL, rating.rate) AS rate, rating.count AS count
FROM shop_products
