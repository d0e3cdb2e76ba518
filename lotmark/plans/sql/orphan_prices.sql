-- Priced items held by no lot of the dimension (the lot's newest version).
with dim as (
    select item_id from (
        select asset_id, item_id, row_number() over (partition by asset_id order by
            last_updated desc nulls last, item_id desc nulls last, buy_date desc nulls last,
            buy_price desc nulls last, upper(buy_currency) desc nulls last, quantity desc nulls last) as rn
        from assets_history) where rn = 1
)
select item_id, count(*) as price_rows, min("timestamp") as first_seen, max("timestamp") as last_seen
from prices_history
where item_id not in (select item_id from dim where item_id is not null)
group by item_id
