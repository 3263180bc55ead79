-- Every order header; the times mean UTC.
SELECT * FROM raw_orders
