SELECT c.city_key, c.city, count(m.customer_key) AS customers
FROM shop_cities c
LEFT JOIN junction_dim_customer m USING (city_key)
GROUP BY ALL
