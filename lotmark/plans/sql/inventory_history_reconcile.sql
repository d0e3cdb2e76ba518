-- Over: dim_assets
-- Lots that the inventory and the history hold differently.
select coalesce(i.asset_id, d.asset_id) as asset_id,
       case when d.asset_id is null then 'not_in_history' when i.asset_id is null then 'not_in_inventory' else 'changed' end as status,
       i.item_id as inventory_item_id, d.item_id as history_item_id,
       i.quantity as inventory_quantity, d.quantity as history_quantity
from inventory i full join dim_assets d on i.asset_id = d.asset_id
where i.asset_id is null or d.asset_id is null or i.item_id is distinct from d.item_id
   or coalesce(i.quantity, 1) is distinct from d.quantity
