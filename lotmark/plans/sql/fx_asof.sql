-- The published mid of each run date, or the last one before it.
with runs as (select distinct cast(run_ts as date) as run_date from fx_responses),
mids as (select currency, effective_date, first(mid order by published_at desc, mid desc) as rate from published_rates group by all),
needs as (select run_date, currency from runs cross join (select distinct currency from published_rates))
select run_date, n.currency, effective_date, rate
from needs n asof left join mids m on n.currency = m.currency and m.effective_date <= n.run_date
