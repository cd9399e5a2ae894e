WITH months AS (
    SELECT category, product_id, year(order_date) * 12 + month(order_date) AS month_no,
        sum(quantity) AS units, (sum(amount) * 100)::HUGEINT AS cents
    FROM ({{category_lines}})
    WHERE order_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY category, product_id, month_no
), compared AS (
    SELECT CASE WHEN m.cents IS NULL THEN p.category ELSE m.category END AS category,
        coalesce(m.month_no, p.month_no + 1) AS month_no, m.cents, p.cents AS old_cents,
        CASE WHEN m.units > 0 AND p.units > 0
            THEN sign(p.cents) * ((2 * abs(p.cents) * m.units + p.units) // (2 * p.units))
            ELSE m.cents END AS at_old_price
    FROM months m
    FULL JOIN months p ON p.product_id = m.product_id AND p.month_no + 1 = m.month_no
)
SELECT category,
    strftime(make_date((month_no - 1) // 12, (month_no - 1) % 12 + 1, 1), '%Y-%m') AS sale_month,
    coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
    coalesce(sum(at_old_price - old_cents), 0) / 100 AS volume_effect,
    coalesce(sum(cents - at_old_price), 0) / 100 AS price_effect,
    coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS gained_revenue,
    coalesce(sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS lost_revenue,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM compared
GROUP BY category, month_no
QUALIFY month_no IN (SELECT month_no FROM months)
    OR month_no < max(month_no) OVER (PARTITION BY category)
