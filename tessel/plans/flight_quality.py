"""Flight data quality and drift jobs: drift tests between half-years, profiles,
pre-training checks and the time-ordered train/validation/test cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.columns import drift_status, local_time, time_bucket_of_hour
from tessel.operators import drift
from tessel.operators.ordering import positions
from tessel.operators.stats import equal_width_histogram, profile as profile_long
from tessel.sources.tables import Tables, clean_flights

NUMERIC_FLIGHT_FEATURES = ["actual_delay_mins", "taxi_out_mins", "gates_in_use"]
CATEGORICAL_FLIGHT_FEATURES = ["origin", "via_airport", "aircraft_type", "time_bucket"]
DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def _feature_names(spark: SparkSession, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature string")


def _sides(spark: SparkSession, root: str, features: list[str], cutoff: str, value_type: str = "double"):
    flights = clean_flights(Tables(spark, root).flights, ["departure_time", *features]).withColumn(
        "time_bucket", time_bucket_of_hour(F.hour("departure_time")))
    long = drift.unpivot_features(flights, features, keys=["departure_time"], value_type=value_type)
    before = F.col("departure_time") < local_time(cutoff)
    return long.where(before).drop("departure_time"), long.where(~before).drop("departure_time")


def psi(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, bins: int = 10) -> DataFrame:
    """PSI of numeric flight columns, production half-year against baseline half-year."""
    base, prod = _sides(spark, root, NUMERIC_FLIGHT_FEATURES, cutoff)
    out = drift.psi(base, prod, bins=bins)
    return (_feature_names(spark, NUMERIC_FLIGHT_FEATURES).join(out, "feature", "left")
            .select("feature", F.coalesce("baseline_n", F.lit(0)).cast("long").alias("baseline_n"),
                    F.coalesce("production_n", F.lit(0)).cast("long").alias("production_n"),
                    "psi", drift_status("psi").alias("status")))


def ks_test(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value of numeric flight columns."""
    base, prod = _sides(spark, root, NUMERIC_FLIGHT_FEATURES, cutoff)
    out = drift.ks_two_sample(base, prod)
    names = _feature_names(spark, NUMERIC_FLIGHT_FEATURES)
    counts_b = base.groupBy("feature").agg(F.count(F.lit(1)).alias("nb"))
    counts_p = prod.groupBy("feature").agg(F.count(F.lit(1)).alias("np_"))
    return (names.join(counts_b, "feature", "left").join(counts_p, "feature", "left").join(out.drop("baseline_n", "production_n"), "feature", "left")
            .select("feature", F.coalesce("nb", F.lit(0)).cast("long").alias("baseline_n"),
                    F.coalesce("np_", F.lit(0)).cast("long").alias("production_n"),
                    "ks_statistic", "ks_p", F.coalesce(F.col("ks_p") < 0.05, F.lit(False)).alias("drift")))


def chi_square_drift(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Chi-square goodness of fit of categorical flight columns, production against baseline."""
    base, prod = _sides(spark, root, CATEGORICAL_FLIGHT_FEATURES, cutoff, value_type="string")
    out = drift.chi_square_gof(base, prod)
    return (_feature_names(spark, CATEGORICAL_FLIGHT_FEATURES).join(out, "feature", "left")
            .select("feature", F.col("categories").cast("long").alias("categories"), "unseen_categories",
                    "chi2_statistic", "chi2_p",
                    F.when(F.col("chi2_p") > 0.05, "OK").when(F.col("chi2_p").isNotNull(), "ALERT").alias("status")))


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of each numeric flight column."""
    flights = clean_flights(Tables(spark, root).flights, NUMERIC_FLIGHT_FEATURES)
    return profile_long(drift.unpivot_features(flights, NUMERIC_FLIGHT_FEATURES), NUMERIC_FLIGHT_FEATURES)


def time_split(spark: SparkSession, root: str, train: float = 0.70, validation: float = 0.85) -> DataFrame:
    """Cut flights 70/15/15 into train, validation and test by departure order (ties by flight_id)."""
    flights = Tables(spark, root).flights.select("flight_id", "departure_time").dropDuplicates(["flight_id"])
    ranked = positions(flights, [], ["departure_time", "flight_id"])
    n = flights.agg(F.count(F.lit(1)).alias("_n"))
    i = F.col("position")
    return (ranked.crossJoin(n)
            .select("flight_id", "departure_time",
                    F.when(i < F.floor(F.lit(train) * F.col("_n")), "train")
                    .when(i < F.floor(F.lit(validation) * F.col("_n")), "validation")
                    .otherwise("test").alias("split")))


def pretrain_checks(spark: SparkSession, root: str, min_route_flights: int = 100, corr_limit: float = 0.99) -> DataFrame:
    """Null counts, delay histogram, near-duplicate numeric features and routes with few flights."""
    flights = clean_flights(Tables(spark, root).flights)
    cols = [c for c in flights.columns]
    nulls = flights.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    null_rows = nulls.select(F.inline(F.array(*[
        F.struct(F.lit("null_count").alias("check"), F.lit(c).alias("subject"), F.col(c).cast("double").alias("value"))
        for c in cols])))
    hist = equal_width_histogram(drift.unpivot_features(flights, ["actual_delay_mins"]), bins=10)
    grid = spark.range(1, 11).select(F.col("id").cast("int").alias("bin"))
    hist = (grid.join(hist.select("bin", "n"), "bin", "left")
            .select(F.lit("delay_histogram").alias("check"), F.col("bin").cast("string").alias("subject"),
                    F.coalesce("n", F.lit(0)).cast("double").alias("value")))
    pairs = [(a, b) for i, a in enumerate(NUMERIC_FLIGHT_FEATURES) for b in NUMERIC_FLIGHT_FEATURES[i + 1:]]
    corr = flights.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}") for a, b in pairs])
    corr_rows = (corr.select(F.inline(F.array(*[
        F.struct(F.lit("high_correlation").alias("check"), F.lit("|".join(sorted((a, b)))).alias("subject"),
                 F.col(f"`{a}|{b}`").alias("value")) for a, b in pairs])))
        .where(F.abs("value") > corr_limit))
    small = (flights.where(F.col("via_airport").isNotNull())
             .groupBy("origin", "via_airport", "destination").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") < min_route_flights)
             .select(F.lit("small_route").alias("check"),
                     F.concat_ws("-", "origin", "via_airport", "destination").alias("subject"),
                     F.col("n").cast("double").alias("value")))
    return null_rows.unionByName(hist).unionByName(corr_rows).unionByName(small)
