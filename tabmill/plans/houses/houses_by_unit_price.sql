-- All houses by price per square metre.
SELECT id, sale_price, gr_liv_area * 0.092903::DOUBLE AS area_m2,
    sale_price / nullif(area_m2, 0) AS price_per_m2
FROM houses ORDER BY price_per_m2 DESC NULLS LAST, id
