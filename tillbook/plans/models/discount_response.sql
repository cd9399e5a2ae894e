SELECT category, count(*) AS line_count,
    CASE WHEN min(discount) < max(discount) THEN regr_slope(quantity, discount) END AS slope,
    CASE WHEN min(discount) < max(discount) THEN regr_intercept(quantity, discount) END AS intercept,
    CASE WHEN min(discount) < max(discount) AND min(quantity) < max(quantity)
        THEN regr_r2(quantity, discount) END AS r_squared
FROM order_items JOIN products USING (product_id)
WHERE quantity > 0 AND discount BETWEEN 0 AND 0.35
GROUP BY category
