-- Over: dim_assets, fct_portfolio
-- Lots recorded under several spellings of their id.
with lots as (
    select trim(asset_id, ' ') as clean_id, asset_id, current_value_pln, pnl_total_pln,
           row_number() over (partition by trim(asset_id, ' ') order by d.last_updated desc, asset_id) as place
    from fct_portfolio join (select asset_id, last_updated from dim_assets) d using (asset_id))
select clean_id, count(*) as spellings, min(asset_id) filter (place = 1) as kept_asset_id,
       sum(current_value_pln) filter (place > 1) as surplus_value_pln, sum(pnl_total_pln) filter (place > 1) as surplus_pnl_pln
from lots group by clean_id having count(*) > 1
