-- Runs without a recorded rate, and the earlier one that valuation falls back on.
with rates as (select "timestamp" as fallback_at, max(rate) as rate from exchange_rates
               where from_currency = 'USD' and to_currency = 'PLN' group by 1),
runs as (select distinct last_updated as run_ts from assets_history where last_updated not in (select fallback_at from rates))
select run_ts, fallback_at, rate as fallback_rate from runs asof left join rates on fallback_at < run_ts
