with sums as (
    select month, category, sum(item_gmv_brl) as brl, sum(item_gmv_usd) as usd,
        (100 * brl)::hugeint as cents
    from $order_lines
    where day is not null
    group by month, category
)
select
    left(this.month::varchar, 7) as order_month,
    this.category,
    this.brl::double as gmv_brl,
    this.usd::double as gmv_usd,
    sign((this.cents - earlier.cents) * earlier.cents)
        * ((abs(this.cents - earlier.cents) * 100000 // nullif(abs(earlier.cents), 0) + 5) // 10)
        / 100 as mom_growth_pct
from sums this
asof left join sums earlier on this.category = earlier.category and this.month > earlier.month
order by order_month, gmv_brl desc, this.category
