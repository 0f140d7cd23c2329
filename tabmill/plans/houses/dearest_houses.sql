-- The twenty highest sales.
SELECT id, neighborhood, gr_liv_area, sale_price,
    (row_number() OVER (ORDER BY sale_price DESC, id) - 1)::INT AS position
FROM houses ORDER BY position LIMIT 20
