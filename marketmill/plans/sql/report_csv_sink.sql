-- Saving a report changes nothing in it but empty text, which comes back as null.
select * replace (nullif(category, '') as category) from $category_gmv_by_month
