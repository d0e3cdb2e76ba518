-- Over: stg_assets
-- Periods during which a lot's staged attributes stayed the same.
with runs as (
    select * from stg_assets
    qualify row_number() over (partition by asset_id, last_updated order by
        item_id desc nulls last, buy_date desc nulls last, buy_price desc nulls last, buy_currency desc nulls last, quantity desc nulls last, category desc nulls last, purchase_channel desc nulls last) = 1),
marked as (
    select *, case when lag(last_updated) over lot is not null
                    and lag(row(item_id, buy_date, buy_price, buy_currency, quantity, category, purchase_channel)) over lot is not distinct from row(item_id, buy_date, buy_price, buy_currency, quantity, category, purchase_channel) then 0 else 1 end as begins
    from runs window lot as (partition by asset_id order by last_updated)),
numbered as (select *, sum(begins) over (partition by asset_id order by last_updated) as version from marked)
select asset_id, version, item_id, buy_date, buy_price, buy_currency, quantity, category, purchase_channel, last_updated as valid_from,
       lead(last_updated) over lot as valid_to, lead(last_updated) over lot is null as is_current
from numbered where begins = 1 window lot as (partition by asset_id order by version)
