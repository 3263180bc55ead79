-- One row per order and run of consecutive exports that hold it with the same status.
WITH exports AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS export_no
    FROM (SELECT DISTINCT exported_at FROM order_exports)
), seen AS (
    SELECT order_id, order_status, exported_at, export_no
    FROM order_exports JOIN exports USING (exported_at)
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY line_no DESC) = 1
), islands AS (
    SELECT *, export_no - row_number() OVER (PARTITION BY order_id, order_status ORDER BY export_no) AS island
    FROM seen
), runs AS (
    SELECT order_id, order_status, min(exported_at) AS valid_from, max(export_no) + 1 AS next_no
    FROM islands GROUP BY order_id, order_status, island
)
SELECT runs.order_id, row_number() OVER (PARTITION BY runs.order_id ORDER BY valid_from) AS version,
    runs.order_status, valid_from, exports.exported_at AS valid_to, exports.exported_at IS NULL AS is_current,
    CASE WHEN seen.order_id IS NOT NULL THEN 'changed' WHEN NOT is_current THEN 'removed' END AS closed_by
FROM runs
    LEFT JOIN exports ON exports.export_no = next_no
    LEFT JOIN seen ON seen.order_id = runs.order_id AND seen.export_no = next_no
