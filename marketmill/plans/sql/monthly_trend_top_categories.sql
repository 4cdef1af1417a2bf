select * from $category_gmv_by_month
where category in (select category from $top_n_categories)
