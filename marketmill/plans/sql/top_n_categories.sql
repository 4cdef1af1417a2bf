select * from $top_categories_total_gmv
order by total_gmv_brl desc, category
limit 10
