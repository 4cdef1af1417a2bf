select * from $conversion_funnel_by_category
order by orders desc, category
limit 10
