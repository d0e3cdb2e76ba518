-- Over: stg_prices
-- Periods during which an item's price stayed the same.
with quotes as (select item_id, fetched_at, max(price_usd) as price_usd from stg_prices group by all),
marked as (select *, case when lag(fetched_at) over item is not null
                           and lag(price_usd) over item is not distinct from price_usd then 0 else 1 end as begins
           from quotes window item as (partition by item_id order by fetched_at)),
numbered as (select *, sum(begins) over (partition by item_id order by fetched_at) as period from marked)
select item_id, max(price_usd) as price_usd, min(fetched_at) as valid_from, max(fetched_at) as last_quoted,
       lead(min(fetched_at)) over (partition by item_id order by period) as valid_to
from numbered group by item_id, period
