-- Errors of the assessed value as a prediction of the price.
SELECT count(*) AS scored_rows, sqrt(avg((assessed_value - sale_price) ^ 2)) AS rmse,
    if(
        min(assessed_value) > -1,
        sqrt(avg((try(ln(1 + assessed_value)) - ln(1 + sale_price)) ^ 2)), NULL
    ) AS rmsle,
    1 - avg((assessed_value - sale_price) ^ 2) / nullif(var_pop(sale_price), 0) AS r2
FROM houses WHERE NOT isnan(assessed_value)
