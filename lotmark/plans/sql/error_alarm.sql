-- Errors summed per job and epoch-aligned 5-minute period; fires at >= 1.
select job, to_timestamp(k * 300) as window_start, to_timestamp(k * 300 + 300) as window_end,
       cast(sum(errors) as bigint) as errors, sum(errors) >= 1 as breached
from (select job, errors, cast(floor(epoch(ts) / 300) as bigint) as k from run_metrics where errors is not null)
group by job, k
