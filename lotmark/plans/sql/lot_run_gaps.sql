-- Runs that a lot missed between its first and last one.
with runs as (select distinct last_updated from assets_history),
lots as (select asset_id, min(last_updated) as first_seen, max(last_updated) as last_seen,
                count(distinct last_updated) as runs_seen from assets_history group by asset_id),
spans as (select asset_id, first_seen, last_seen, runs_seen, count(*) - runs_seen as missed_runs
          from lots join runs on last_updated between first_seen and last_seen
          group by asset_id, first_seen, last_seen, runs_seen)
select * from spans where missed_runs > 0
