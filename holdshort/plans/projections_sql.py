"""DuckDB reference SQL for independently validating the projection queries."""

from holdshort.plans.profile_sql import FINITE_FLIGHTS


def _standardise_columns_sql(stddev_function: str, suffix: str) -> str:
    return ", ".join(
        f"({c} - avg({c}) OVER ()) / nullif({stddev_function}({c}) OVER (), 0) AS {c}_{suffix}"
        for c in ("flight", "dep_time", "duration")
    )


ZSCORE_COLUMNS = f"""
SELECT row_id, {_standardise_columns_sql("stddev_samp", "z")}, {_standardise_columns_sql("stddev_pop", "zp")}
FROM ({FINITE_FLIGHTS})"""

PROJECTION_INDEX = f"""
WITH points AS (
    SELECT {_standardise_columns_sql("stddev_samp", "z")} FROM flights
    WHERE isfinite(flight) AND isfinite(dep_time) AND isfinite(duration)),
normals AS (
    SELECT plane_id, u_dep_time * v_duration - u_duration * v_dep_time AS a,
           u_duration * v_flight - u_flight * v_duration AS b,
           u_flight * v_dep_time - u_dep_time * v_flight AS c, a * a + b * b + c * c AS size
    FROM projection_planes WHERE isfinite(size) AND size > 0),
indexes AS (
    SELECT plane_id,
           (avg(exp(-(flight_z ^ 2 + dep_time_z ^ 2 + duration_z ^ 2
                      - (a * flight_z + b * dep_time_z + c * duration_z) ^ 2 / size) / 2))
            - exp(-1)) / (1 - exp(-1)) AS central_mass
    FROM normals, points GROUP BY plane_id)
SELECT plane_id, central_mass, if(central_mass IS NULL, NULL,
       row_number() OVER (ORDER BY round(central_mass, 11) DESC NULLS LAST, plane_id))::INT AS rank
FROM projection_planes LEFT JOIN indexes USING (plane_id)"""
