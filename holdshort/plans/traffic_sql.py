"""DuckDB reference SQL for independently validating the traffic queries."""

from holdshort.plans.features_sql import HISTORY, TIME_OF_DAY, modulo
from holdshort.plans.profile_sql import FINITE_FLIGHTS

DELAY_RATES_BY_GROUP = f"""
WITH grouped AS (
    SELECT is_delayed, unnest(['airline', 'day_of_week', 'dep_hour', 'time_of_day']) AS dimension,
           unnest([airline, day_of_week::VARCHAR, dep_hour::VARCHAR, {TIME_OF_DAY}]) AS group_value
    FROM (SELECT *, {modulo("floor(dep_time / 60)", 24)} AS dep_hour FROM ({FINITE_FLIGHTS})))
SELECT dimension, group_value, count(*) AS n_flights, sum(is_delayed)::BIGINT AS n_delayed,
       avg(is_delayed) AS delay_rate
FROM grouped WHERE is_delayed IN (0, 1) AND group_value IS NOT NULL GROUP BY ALL"""

ROUTE_PROFILE = f"""
SELECT *, (n_flights >= quantile_cont(n_flights, 0.75) OVER ())::INT AS is_common_route
FROM (SELECT airport_from || '_' || airport_to AS route, count(*) AS n_flights,
             sum(is_delayed) / count(*) AS delay_rate, avg(duration) AS avg_duration,
             avg(dep_time) AS avg_dep_time
      FROM ({HISTORY}) WHERE route IS NOT NULL GROUP BY ALL)"""

EXTREME_ROUTES = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * delay_rate, route)::INT AS rank,
       route, n_flights, delay_rate
FROM ({ROUTE_PROFILE}), (VALUES ('highest', -1), ('lowest', 1)) AS sides(side, sign)
WHERE is_common_route = 1 QUALIFY rank <= 10"""

SCHEDULED_ROUTE_LOOKUP = f"""
SELECT schedule_id, route, n_flights, delay_rate, coalesce(is_common_route, 0) AS is_common_route
FROM (SELECT schedule_id, airport_from || '_' || airport_to AS route FROM scheduled_flights)
LEFT JOIN ({ROUTE_PROFILE}) USING (route)"""
