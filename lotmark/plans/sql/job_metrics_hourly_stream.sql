-- Invocations, errors and durations of each job and hour.
select job, time_bucket(interval 1 hour, ts) as window_start, count(*) as invocations, sum(errors) as errors,
       max(duration_ms) as max_ms, avg(duration_ms) as mean_ms
from run_metrics group by 1, 2
