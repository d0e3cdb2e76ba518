-- Every lot valued at its item's latest USD price and the latest USD->PLN rate.
-- Money as integers scaled by 10^9; rhaz(n, d) = n / d rounded half away from zero
-- is written out as sign(n) * sign(d) * ((2|n| + |d|) // (2|d|)).
with stg as (
    select asset_id, item_id, buy_date,
           cast(buy_price as decimal(38,9)) as buy_price,
           upper(buy_currency) as buy_currency, quantity,
           case when category is null then null else array_to_string(list_transform(
               range(1, length(category) + 1),
               lambda i: case when i = 1 or regexp_matches(substring(category, i - 1, 1), '[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]')
                         then upper(substring(category, i, 1)) else lower(substring(category, i, 1)) end), '') end as category,
           purchase_channel, last_updated
    from assets_history
),
dim as (
    select md5(asset_id) as asset_sk, * exclude (rn) from (
        select *, row_number() over (partition by asset_id order by
            last_updated desc nulls last, item_id desc nulls last, buy_date desc nulls last,
            buy_price desc nulls last, buy_currency desc nulls last, quantity desc nulls last,
            category desc nulls last, purchase_channel desc nulls last) as rn
        from stg) where rn = 1
),
prices as (
    select item_id, price_usd, fetched_at as price_fetched_at from (
        select *, row_number() over (partition by item_id
                                     order by fetched_at desc nulls last, price_usd desc nulls last) as rn
        from (select item_id, cast(price_usd as decimal(38,9)) as price_usd, "timestamp" as fetched_at
              from prices_history)) where rn = 1
),
rate as (
    select rate, fetched_at as rate_fetched_at from (
        select *, row_number() over (partition by from_currency, to_currency
                                     order by fetched_at desc nulls last, rate desc nulls last,
                                              rate_source desc nulls last) as rn
        from (select from_currency, to_currency, cast(rate as decimal(38,9)) as rate,
                     source as rate_source, "timestamp" as fetched_at from exchange_rates)) where rn = 1
    and from_currency = 'USD' and to_currency = 'PLN'
),
base as (
    select d.*, p.price_usd, p.price_fetched_at, r.rate, r.rate_fetched_at,
           cast(p.price_usd * 1000000000 as hugeint) as p9,
           cast(r.rate * 1000000000 as hugeint) as r9,
           cast(d.buy_price * 1000000000 as hugeint) as b9,
           cast(d.quantity as hugeint) as q
    from dim d left join prices p on d.item_id = p.item_id
    left join rate r on true
),
u as (
    select *, sign(p9 * r9) * ((2 * abs(p9 * r9) + 1000000000) // 2000000000) as u9 from base
),
k as (
    select *, u9 - b9 as diff9,
           case when b9 = 0 then null else
               sign(u9 - b9) * sign(b9) * ((2 * abs((u9 - b9) * 1000000000) + abs(b9)) // (2 * abs(b9))) end as ratio9
    from u
)
select asset_sk, asset_id, item_id, buy_date, buy_price as buy_price_pln, buy_currency, quantity,
       category, purchase_channel, price_usd as current_price_usd,
       cast(sign(u9) * ((2 * abs(u9) + 10000000) // 20000000) as decimal(38,0)) * 0.01 as current_price_pln,
       price_fetched_at, rate as usd_pln_rate, rate_fetched_at,
       cast(sign(p9 * q) * ((2 * abs(p9 * q) + 10000000) // 20000000) as decimal(38,0)) * 0.01 as current_value_usd,
       cast(sign(u9 * q) * ((2 * abs(u9 * q) + 10000000) // 20000000) as decimal(38,0)) * 0.01 as current_value_pln,
       cast(sign(diff9) * ((2 * abs(diff9) + 10000000) // 20000000) as decimal(38,0)) * 0.01 as pnl_per_unit_pln,
       cast(sign(diff9 * q) * ((2 * abs(diff9 * q) + 10000000) // 20000000) as decimal(38,0)) * 0.01 as pnl_total_pln,
       cast(sign(ratio9) * ((2 * abs(ratio9) + 100000) // 200000) as decimal(38,0)) * 0.01 as pnl_pct
from k
