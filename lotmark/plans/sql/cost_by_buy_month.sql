-- Lots, units and exact cost of the dimension's lots by purchase month.
with stg as (
    select asset_id, item_id, buy_date, cast(buy_price as decimal(38,9)) as buy_price,
           upper(buy_currency) as buy_currency, quantity,
           case when category is null then null else array_to_string(list_transform(
               range(1, length(category) + 1),
               lambda i: case when i = 1 or regexp_matches(substring(category, i - 1, 1), '[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]')
                         then upper(substring(category, i, 1)) else lower(substring(category, i, 1)) end), '') end as category,
           purchase_channel, last_updated
    from assets_history
),
dim as (
    select * from (
        select *, row_number() over (partition by asset_id order by
            last_updated desc nulls last, item_id desc nulls last, buy_date desc nulls last,
            buy_price desc nulls last, buy_currency desc nulls last, quantity desc nulls last,
            category desc nulls last, purchase_channel desc nulls last) as rn
        from stg) where rn = 1
)
select buy_month, lots, quantity,
       cast(sign(s9) * ((2 * abs(s9) + 10000000) // 20000000) as decimal(38,0)) * 0.01 as cost_pln
from (select strftime(buy_date, '%Y-%m') as buy_month, count(*) as lots, sum(quantity) as quantity,
             sum(cast(buy_price * 1000000000 as hugeint) * cast(quantity as hugeint)) as s9
      from dim group by 1)
