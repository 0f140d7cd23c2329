-- Houses per cell in six scatter views.
WITH points (x_column, y_column, x_text, x, y) AS (
    SELECT 'sale_price', 'gr_liv_area', NULL, sale_price, gr_liv_area FROM houses
    UNION ALL SELECT 'sale_price', 'bsmt_full_bath', NULL, sale_price, bsmt_full_bath FROM houses
    UNION ALL SELECT 'heating_qc', 'bsmt_full_bath', heating_qc, NULL, bsmt_full_bath FROM houses
    UNION ALL SELECT 'heating_qc', 'sale_price', heating_qc, NULL, sale_price FROM houses
    UNION ALL SELECT 'exter_qual', 'sale_price', exter_qual, NULL, sale_price FROM houses
    UNION ALL SELECT 'garage_area', 'sale_price', NULL, garage_area, sale_price FROM houses
), placed AS (
    SELECT x_column, y_column,
        coalesce(x_text, if(min(x) OVER w = max(x) OVER w, 25, least(floor(
            (x - min(x) OVER w) * 50 / (max(x) OVER w - min(x) OVER w)
        ), 49))::INT::VARCHAR) AS x_cell,
        if(min(y) OVER w = max(y) OVER w, 25, least(floor(
            (y - min(y) OVER w) * 50 / (max(y) OVER w - min(y) OVER w)
        ), 49))::INT::VARCHAR AS y_cell
    FROM points WHERE (x IS NOT NULL OR x_text IS NOT NULL) AND y IS NOT NULL
    WINDOW w AS (PARTITION BY x_column, y_column)
)
SELECT *, count(*) AS row_count FROM placed GROUP BY ALL
