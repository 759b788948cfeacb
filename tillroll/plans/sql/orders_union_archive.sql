-- orders_union_archive
SELECT * FROM shop_orders UNION SELECT * FROM shop_orders_archive
