-- Rates that runs lack, from the newest publication at that time.
with published as (select published_at, max(mid) as mid from published_rates where currency = 'USD' group by 1),
runs as (select distinct last_updated as run_ts from assets_history where last_updated not in (
    select "timestamp" from exchange_rates where from_currency = 'USD' and to_currency = 'PLN'))
select 'USD' as from_currency, 'PLN' as to_currency, mid as rate, 'NBP' as source, run_ts as "timestamp"
from runs asof join published on published_at <= run_ts
