"""SQL (DuckDB) for what the writing jobs return after a write; tests
compare the jobs with it."""

from tripwise.plans.temporal import HOURLY_DEMAND_SQL
from tripwise.plans.zones import TOP_DROPOFF_ZONES_SQL
from tripwise.sources.trips import TRIP_FACTS_SQL

# The busiest street-hail drop-off zones of 2019, as written and read back.
BUSIEST_GREEN_ZONES_2019_SQL = f"""
SELECT zone, trips FROM ({TOP_DROPOFF_ZONES_SQL})
WHERE service = 'green' AND year = 2019 AND day_type = 'all'
"""

# Ride-hail hourly demand of 2023, as written with header timestamp,count.
HVFHV_HOURLY_2023_SQL = f"""
SELECT slot AS timestamp, trips AS count FROM ({HOURLY_DEMAND_SQL})
WHERE service = 'hvfhv' AND year = 2023
"""

# Stored rows per distinct manifest file after landing every file.
LANDED_ROWS_PER_FILE_SQL = TRIP_FACTS_SQL + """
, m AS (SELECT DISTINCT file_name, service, year, month FROM trip_files),
c AS (SELECT source_file, COUNT(*) AS rows FROM trips GROUP BY source_file)
SELECT file_name, service, year, month, COALESCE(rows, 0) AS rows FROM m LEFT JOIN c ON c.source_file = m.file_name
"""

# Facts read from the store with both services and the default years.
STORE_TRIP_FACTS_SQL = TRIP_FACTS_SQL + """
SELECT service, year, month, pickup_ts, request_ts, pickup_zone, dropoff_zone, distance_mi, source_file,
       dropoff_ts, fare
FROM trips WHERE year BETWEEN 2019 AND 2022
"""
