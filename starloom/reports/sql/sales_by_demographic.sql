SELECT
    grouping(gender, age_band, category) AS rolled_up, gender, age_band, category,
    count(*) AS transactions, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(s.sales), 0) AS sales, avg(s.sales) AS mean_sale
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS age_band FROM star_sales) s
GROUP BY CUBE (gender, age_band, category)
HAVING count(*) > 0
