-- (lot, time) pairs holding two or more distinct rows.
with d as (select distinct * from assets_history),
     newest as (select asset_id, max(last_updated) as m from assets_history group by asset_id)
select d.asset_id, d.last_updated, count(*) as versions, d.last_updated = n.m as is_latest
from d join newest n using (asset_id)
group by d.asset_id, d.last_updated, n.m
having count(*) >= 2
