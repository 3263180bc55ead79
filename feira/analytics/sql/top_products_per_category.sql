-- The ten products of each category with the most delivered revenue.
WITH revenues AS (
    SELECT coalesce(product_category_name, 'unknown') AS category_name, product_id, count(*) AS item_count,
        coalesce(sum(price), 0)::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
        JOIN products USING (product_id)
    WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT category_name,
    (row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id))::INTEGER AS sales_rank,
    product_id, item_count, revenue, sum(revenue) OVER (PARTITION BY category_name) AS category_revenue
FROM revenues QUALIFY sales_rank <= 10
