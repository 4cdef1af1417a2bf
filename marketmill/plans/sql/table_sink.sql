-- Storing a table changes nothing in it.
select * from $fact_orders
