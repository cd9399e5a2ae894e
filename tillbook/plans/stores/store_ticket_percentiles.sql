SELECT store_id, sale_month, count(*) AS ticket_count, avg(ticket) AS mean_ticket,
    quantile_cont(ticket, 0.25) AS p25, quantile_cont(ticket, 0.5) AS p50,
    quantile_cont(ticket, 0.75) AS p75, quantile_cont(ticket, 0.95) AS p95, max(ticket) AS max_ticket
FROM (
    SELECT store_id, sale_month, sum(amount)::DOUBLE AS ticket
    FROM ({{sales_lines}})
    WHERE amount IS NOT NULL
    GROUP BY store_id, sale_month, order_id
)
GROUP BY store_id, sale_month
