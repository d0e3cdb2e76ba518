-- Over: dim_assets, latest_price
-- Lots without a usable price.
select asset_id, d.item_id, quantity, case when p.item_id is null then 'no_price' else 'latest_null' end as reason
from dim_assets d left join latest_price p on d.item_id = p.item_id
where p.price_usd is null
