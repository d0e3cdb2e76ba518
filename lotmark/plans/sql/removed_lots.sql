-- Over: dim_assets
-- Lots that the newest run lacks.
select asset_id, item_id, quantity, last_updated as last_seen,
       (select count(distinct h.last_updated) from assets_history h where h.last_updated > d.last_updated) as runs_since
from dim_assets d where last_updated < (select max(last_updated) from assets_history)
