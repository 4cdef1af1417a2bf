-- Every buyer's scores today (`days_back` 0) and from the purchases of at least 90 days ago.
with spending as (
    select distinct person, order_id, day, item_gmv_brl, max(day) over () - day as age
    from $order_lines
    where person is not null and day is not null
),
measures as (
    select
        days_back,
        person as customer_unique_id,
        max(max(day)) over (partition by days_back) - max(day) as recency,
        count(distinct order_id) as frequency,
        sum(item_gmv_brl)::double as monetary
    from (select *, unnest([0, 90]) as days_back from spending)
    where age >= days_back
    group by days_back, person
),
scores as (
    select *,
        6 - ntile(5) over (snapshot order by recency, customer_unique_id) as r_score,
        ntile(5) over (snapshot order by frequency, customer_unique_id) as f_score,
        ntile(5) over (snapshot order by monetary nulls first, customer_unique_id) as m_score
    from measures
    window snapshot as (partition by days_back)
)
select *,
    case
        when r_score <= 2 then if(f_score <= 2, 'Lost', 'At-Risk')
        when least(f_score, m_score) <= 2 then 'Potential'
        else if(3 in (r_score, f_score, m_score), 'Loyal', 'Champions')
    end as segment
from scores
