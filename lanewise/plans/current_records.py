"""One current row per traffic record, and reports that must not count re-sent records twice.

A record may be delivered several times, corrected or not, and files may be read
in any order.  The delivery that landed last counts, as a whole; of deliveries
that landed together, the one whose file name sorts last.  That choice does not
depend on the order of reading, so merging a delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import schemas, tables_dir, workspace
from lanewise.functions import cleaning, traffic
from lanewise.operators.upsert_store import UpsertStore, latest
from lanewise.plans.traffic_reports import canonical_form, filled_traffic_select

DELIVERY = ["landed_at", "source_file"]
MEASURES = ["Electric_Vehicles_Count", "Motor_Vehicles_Count", "Vehicle_Intensity"]
CURRENT_COLUMNS = schemas.TRAFFIC_COLUMNS + MEASURES + ["landed_at"]

# --- reference SQL -------------------------------------------------------------------------

LATEST_DELIVERIES_SQL = """
SELECT * FROM traffic_counts
QUALIFY row_number() OVER (PARTITION BY Record_ID ORDER BY landed_at DESC, source_file DESC) = 1
"""

# The latest delivery of each record, NULLs filled, with its vehicle counts and intensity.
CURRENT_RECORDS_SQL = f"""
WITH latest AS ({LATEST_DELIVERIES_SQL}),
filled AS (SELECT {filled_traffic_select()}, landed_at FROM latest),
counted AS (SELECT *, EV_Car + EV_Bike AS Electric_Vehicles_Count FROM filled),
motor AS (
  SELECT *, Electric_Vehicles_Count + Two_wheeled_motor_vehicles + Cars_and_taxis + Buses_and_coaches
            + LGV_Type + HGV_Type AS Motor_Vehicles_Count FROM counted)
SELECT {', '.join(schemas.TRAFFIC_COLUMNS)}, Electric_Vehicles_Count, Motor_Vehicles_Count,
       CASE WHEN Link_length_km = 0 THEN NULL ELSE CAST(Motor_Vehicles_Count AS DOUBLE) / Link_length_km END
         AS Vehicle_Intensity, landed_at
FROM motor
"""

# Mean level per site and year, next to the same site's level a year earlier.
MATCHED_SITE_GROWTH_SQL = f"""
WITH current AS ({CURRENT_RECORDS_SQL}),
levels AS (
  SELECT Region_id, Count_point_id, Year, avg(Motor_Vehicles_Count) AS level FROM current
  WHERE Region_id <> 0 AND Count_point_id <> 0 AND Year <> 0 GROUP BY ALL)
SELECT c.Region_id, c.Year, CAST(count(*) AS BIGINT) AS sites, avg(p.level) AS previous_level,
       avg(c.level) AS current_level,
       CASE WHEN avg(p.level) = 0 THEN NULL ELSE avg(c.level) / avg(p.level) END AS ratio
FROM levels c JOIN levels p
  ON p.Region_id = c.Region_id AND p.Count_point_id = c.Count_point_id AND p.Year = c.Year - 1
GROUP BY c.Region_id, c.Year
"""

# --- the current table ---------------------------------------------------------------------


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """One row per Record_ID: all columns of its latest delivery."""
    return latest(landed, "Record_ID", DELIVERY)


def current_rows(deliveries: DataFrame, *others: str) -> DataFrame:
    """Gold rows of deliveries: NULLs filled, vehicle counts and intensity added; repeats are kept.

    The columns ``others`` are handed on as they are.
    """
    out = cleaning.fill_null_strings(deliveries, schemas.TRAFFIC_COLUMNS)
    out = cleaning.fill_null_numbers(out, schemas.TRAFFIC_COLUMNS)
    out = traffic.with_motor_vehicle_count(traffic.with_electric_vehicle_count(out))
    return traffic.with_vehicle_intensity(out).select(*CURRENT_COLUMNS, "source_file", *others)


def current_table(spark: SparkSession, path: str) -> UpsertStore:
    """The table of current records under ``path``, kept between runs."""
    measures = [T.StructField(c, T.DoubleType() if c == "Vehicle_Intensity" else T.IntegerType()) for c in MEASURES]
    schema = T.StructType([*schemas.TRAFFIC_SCHEMA.fields, *measures, T.StructField("landed_at", T.TimestampType()),
                           T.StructField("source_file", T.StringType())])
    return UpsertStore(spark, path, schema, "Record_ID", DELIVERY)


def refresh_current_records(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> None:
    """Merge the deliveries that ``stream`` brings since its last run into the table under ``path``.

    A run writes its own records and rewrites only buckets in which many have changed.
    Without new files the table is not touched.
    """
    current_table(spark, path).follow(current_rows(stream.select(*schemas.TRAFFIC_COLUMNS, *DELIVERY)), checkpoint)


def read_current_records(spark: SparkSession, path: str) -> DataFrame:
    return current_table(spark, path).read().select(CURRENT_COLUMNS)


# --- reports -------------------------------------------------------------------------------


def landed_deliveries(spark: SparkSession, tables_folder: str, columns: list[str] = schemas.TRAFFIC_COLUMNS) -> DataFrame:
    """The latest delivery of each landed record, with ``columns`` of it as landed."""
    landed = tables_dir.read(spark, tables_folder, "traffic_counts")
    return latest_deliveries(landed.select("Record_ID", *[c for c in columns if c != "Record_ID"], *DELIVERY))


def landed_records(spark: SparkSession, tables_folder: str, columns: list[str], as_landed: dict[str, str] | None = None) -> DataFrame:
    """Record_ID and ``columns`` of the current row of each landed record.

    Values are filled and measured before deliveries are compared, so only the columns
    asked for are shuffled.  ``as_landed`` names further columns and whose unfilled values they hold.
    """
    landed = tables_dir.read(spark, tables_folder, "traffic_counts")
    unfilled = {name: F.col(source) for name, source in (as_landed or {}).items()}
    rows = current_rows(landed.withColumns(unfilled) if unfilled else landed, *unfilled)
    return latest_deliveries(rows.select("Record_ID", *columns, *unfilled, *DELIVERY)).drop(*DELIVERY)


def matched_site_growth(spark: SparkSession, tables_folder: str) -> DataFrame:
    return matched_site_growth_of(landed_records(
        spark, tables_folder, ["Region_id", "Count_point_id", "Year", "Motor_Vehicles_Count"]))


def matched_site_growth_of(current: DataFrame) -> DataFrame:
    """Yearly change of motor traffic per region, over the sites counted both in a year and the one before.

    Every site weighs the same, so neither a new choice of sites nor more counts
    at some of them passes for growth.
    """
    site = ["Region_id", "Count_point_id"]
    levels = (current.where("Region_id <> 0 AND Count_point_id <> 0 AND Year <> 0")
              .groupBy(*site, "Year").agg(F.avg("Motor_Vehicles_Count").alias("level")))
    # One row per site and year, so a window holds no more rows than there are years.
    before = F.lag(F.struct("Year", "level")).over(Window.partitionBy(*site).orderBy("Year"))
    matched = levels.withColumn("before", before).where(F.col("before.Year") == F.col("Year") - 1)
    out = matched.groupBy("Region_id", "Year").agg(
        F.count("*").alias("sites"), F.avg("before.level").alias("previous_level"), F.avg("level").alias("current_level"))
    return out.withColumn("ratio", F.try_divide("current_level", "previous_level"))


DETAILS = ["Region_id", "Region_name", "Local_authority_name", "Road_name", "Road_Category_ID", "Latitude", "Longitude",
           "Link_length_km"]


def count_point_directory(spark: SparkSession, tables_folder: str) -> DataFrame:
    return count_point_directory_of(landed_deliveries(spark, tables_folder, ["Count_point_id", *DETAILS]))


def count_point_directory_of(deliveries: DataFrame, details: list[str] = DETAILS) -> DataFrame:
    """One reference row per counting site: its records and, for each detail, the value most of them give.

    Texts that differ only in case or spaces are one value, shown in its commonest
    spelling.  Ties go to the smallest value.  ``disagreements`` counts the details
    for which the site's records give several values.  Records that give the same
    details are counted first and values before anything is ranked, so a site with
    many records is no hot key.
    """
    types = dict(schemas.TRAFFIC_FIELDS)
    given = [F.struct(F.lit(-1).alias("detail"), F.lit(0.0).alias("number"), F.lit("").alias("form"), F.lit("").alias("text"))]
    for i, name in enumerate(details):
        value, text = F.col(name), isinstance(types[name], T.StringType)
        there = value.isNotNull() if text else value.isNotNull() & ~F.isnan(value.cast("double"))
        given.append(F.when(there, F.struct(
            F.lit(i).alias("detail"), (F.lit(0.0) if text else value.cast("double")).alias("number"),
            (canonical_form(value) if text else F.lit("")).alias("form"), (value if text else F.lit("")).alias("text"))))
    site = "Count_point_id"
    alike = deliveries.where(F.col(site).isNotNull()).groupBy(site, *details).agg(F.count("*").alias("n"))
    values = alike.select(site, "n", F.explode(F.array(*given)).alias("v")).where("v IS NOT NULL")
    spellings = values.select(site, "n", "v.*").groupBy(site, "detail", "number", "form", "text").agg(F.sum("n").alias("n"))
    forms = spellings.groupBy(site, "detail", "number", "form").agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "text"))["text"].alias("text"))
    best = forms.groupBy(site, "detail").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "number", "form", "text")).alias("best"), F.count("*").alias("values"))
    picked = [F.max(F.when(F.col("detail") == i, F.col("best.text" if isinstance(types[name], T.StringType) else "best.number")))
              .cast(types[name]).alias(name) for i, name in enumerate(details)]
    return best.groupBy(site).agg(F.max(F.when(F.col("detail") == -1, -F.col("best.n"))).alias("records"), *picked,
                                  F.count_if(F.col("values") > 1).cast("int").alias("disagreements"))


# Each narrows the ones before it.
FORECAST_KEYS = ["Road_Category_ID", "hour", "Count_point_id", "Direction_of_travel"]
#: How many counts the wider group's forecast weighs in a narrower one.
PRIOR_COUNTS = 4


def volume_forecast(spark: SparkSession, tables_folder: str) -> DataFrame:
    records = landed_records(spark, tables_folder, ["Year", *FORECAST_KEYS, "Motor_Vehicles_Count"])
    return volume_forecast_of(workspace.stored(records, "forecast-records"))


def volume_forecast_of(current: DataFrame) -> DataFrame:
    """Motor vehicles to expect for each record of the latest year, learned from all earlier years.

    The forecast starts from the mean over everything and is narrowed down to the
    road category, hour, site and direction.  Each step takes the group's own mean
    as far as it has counts, so a site never counted before gets that of its
    category and hour.
    """
    rows = current.where("Year > 0").select("Record_ID", "Year", *FORECAST_KEYS, "Motor_Vehicles_Count")
    latest = rows.agg(F.max("Year")).first()[0] or 0
    known = F.col("Year") < latest
    cells = rows.groupBy(*FORECAST_KEYS).agg(
        F.count_if(known).alias("n"), F.coalesce(F.sum(F.when(known, F.col("Motor_Vehicles_Count"))), F.lit(0)).alias("total"))
    overall = rows.where(known).agg(F.try_divide(F.sum("Motor_Vehicles_Count"), F.count("Motor_Vehicles_Count"))).first()[0]
    forecast = None
    for depth in range(1, len(FORECAST_KEYS) + 1):
        group = cells.groupBy(*FORECAST_KEYS[:depth]).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        if forecast is not None:
            group = group.join(forecast, FORECAST_KEYS[:depth - 1])
        wider = F.lit(overall).cast("double") if forecast is None else F.col("expected_vehicles")
        expected = (F.col("total") + PRIOR_COUNTS * wider) / (F.col("n") + PRIOR_COUNTS)
        forecast = group.select(*FORECAST_KEYS[:depth], F.greatest(expected, F.lit(0.0)).alias("expected_vehicles"))
    due = rows.where((F.col("Year") == latest) & F.lit(overall is not None))
    return due.join(forecast, FORECAST_KEYS).select(
        "Record_ID", F.col("Motor_Vehicles_Count").alias("motor_vehicles"), "expected_vehicles")


# Values per site and detail with their rows, ranked; texts compare without case and surplus spaces.
COUNT_POINT_DIRECTORY_SQL = f"""
WITH latest AS ({LATEST_DELIVERIES_SQL}),
sites AS (SELECT Count_point_id, CAST(count(*) AS BIGINT) AS records FROM latest
          WHERE Count_point_id IS NOT NULL GROUP BY 1),
given AS (
  {' UNION ALL '.join(
      f"SELECT Count_point_id, '{name}' AS detail, "
      + (f"0.0::DOUBLE AS number, lower(regexp_replace(trim({name}), ' +', ' ', 'g')) AS form, {name} AS text"
         if isinstance(dict(schemas.TRAFFIC_FIELDS)[name], T.StringType)
         else f"CAST({name} AS DOUBLE) AS number, '' AS form, '' AS text")
      + f" FROM latest WHERE {name} IS NOT NULL"
      + (f" AND NOT isnan({name})" if isinstance(dict(schemas.TRAFFIC_FIELDS)[name], T.DoubleType) else "")
      for name in DETAILS)}),
spellings AS (SELECT Count_point_id, detail, number, form, text, count(*) AS n FROM given GROUP BY ALL),
forms AS (
  SELECT *, sum(n) OVER (PARTITION BY Count_point_id, detail, number, form) AS total FROM spellings
  QUALIFY row_number() OVER (PARTITION BY Count_point_id, detail, number, form ORDER BY n DESC, text) = 1),
best AS (
  SELECT *, count(*) OVER (PARTITION BY Count_point_id, detail) AS choices FROM forms
  QUALIFY row_number() OVER (PARTITION BY Count_point_id, detail ORDER BY total DESC, number, form) = 1)
SELECT s.Count_point_id, s.records,
       {', '.join(
           f"max(CASE WHEN detail = '{name}' THEN "
           + ("text" if isinstance(dict(schemas.TRAFFIC_FIELDS)[name], T.StringType) else "number") + f" END) AS {name}"
           for name in DETAILS)},
       CAST(count(*) FILTER (choices > 1) AS INTEGER) AS disagreements
FROM sites s LEFT JOIN best b ON b.Count_point_id = s.Count_point_id
GROUP BY s.Count_point_id, s.records
"""
