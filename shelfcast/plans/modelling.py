"""Feature jobs: encodings, transforms, F-test selection, scaling, vectors and sequence windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import log1p_defined
from shelfcast.operators import features as FE
from shelfcast.operators import windows as WI
from shelfcast.operators.drift import feature_drift as drift_op
from shelfcast.plans.preparation import CLEAN_AND_SPLIT_SQL, cleaned_table, prepared_stages, train_rows
from shelfcast.plans.series import SPLIT_ORDERED_SQL

SERIES = ["store_nbr", "products"]
ONE_HOT_COLUMNS = ["products", "city"]


def parted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with their candidate features, label and 60/20/20 (or horizon) part.

    The parts come from a global row order, so the table is committed as a
    stage beside the cleaned table; the F-test, the scaler fit and the
    feature jobs all read it instead of numbering the rows again.
    """
    runner = prepared_stages(spark, data_dir)
    return runner.stage("parted", lambda: FE.candidate_columns(FE.assign_parts(cleaned_table(spark, data_dir))))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of products and city fitted on training rows."""
    return FE.one_hot_vocabulary(train_rows(spark, data_dir), ONE_HOT_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of products then city over the training vocabularies, for every row."""
    clean = cleaned_table(spark, data_dir)
    vocab = FE.one_hot_vocabulary(clean.filter("split = 'train'"), ONE_HOT_COLUMNS)
    return FE.one_hot_encode(clean.select("id", *ONE_HOT_COLUMNS), vocab, ONE_HOT_COLUMNS).select("id", "onehot")


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine pairs of weekday and month."""
    return FE.cyclical_columns(cleaned_table(spark, data_dir)).select(
        "id", "sin_weekday", "cos_weekday", "sin_month", "cos_month")


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + x)`` of sales and promotions."""
    return cleaned_table(spark, data_dir).select(
        "id", log1p_defined("sales").alias("log_sales"), log1p_defined("promo").alias("log_promo"))


def f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-test of each candidate feature against log sales on the training part."""
    return FE.f_scores(parted_rows(spark, data_dir).filter("part = 'train'"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently each candidate feature is distributed after training than in it, horizon included."""
    return drift_op(parted_rows(spark, data_dir), {name: FE.candidate(name) for name in FE.CANDIDATES},
                    "train", ["validation", "test", "horizon"])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose training F-test p-value is below 0.05."""
    return FE.select_features(f_scores(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate standardised with training statistics, for every row."""
    scaled = FE.standard_scale(parted_rows(spark, data_dir), fit_mask=F.col("part") == "train")
    return scaled.select("id", *FE.CANDIDATES)


def selected_names(spark: SparkSession, data_dir: str) -> list[str]:
    """The selected feature names in rank order (a short list of fitted state)."""
    return [r["feature"] for r in select_features(spark, data_dir).orderBy("rank").collect()]


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected, standardised features packed as a float array, with the log-sales label and part."""
    names = selected_names(spark, data_dir)
    scaled = FE.standard_scale(parted_rows(spark, data_dir), fit_mask=F.col("part") == "train")
    return FE.feature_vectors(scaled, names).select("id", "features", "label", "part")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, encoded, selected and standardised feature rows with log-sales labels."""
    names = selected_names(spark, data_dir)
    # The store number is a feature too; the series keeps its own beside the scaled one.
    rows = parted_rows(spark, data_dir).withColumn("store", F.col("store_nbr"))
    vocab = FE.one_hot_vocabulary(rows.filter("split = 'train'"), ONE_HOT_COLUMNS)
    scaled = FE.standard_scale(rows, fit_mask=F.col("part") == "train")
    encoded = FE.one_hot_encode(FE.feature_vectors(scaled, names), vocab, ONE_HOT_COLUMNS)
    return encoded.select("id", F.col("store").alias("store_nbr"), "products", "date", "part", "onehot", "features", "label")


def sequence_windows(spark: SparkSession, data_dir: str, steps: int = 30) -> DataFrame:
    """Per series, 30-step windows of the four step features with the row's log sales as label."""
    rows = WI.step_features(train_rows(spark, data_dir))
    wins = WI.sequence_windows(rows, SERIES, ["date", "id"], steps)
    return wins.select("id", "store_nbr", "products", "date", F.col("window").cast("array<array<float>>"),
                       log1p_defined("sales").alias("label"))


def scoring_windows(spark: SparkSession, data_dir: str, steps: int = 30) -> DataFrame:
    """For each horizon row, the 30 steps before it in its series, reaching back into history."""
    rows = WI.step_features(cleaned_table(spark, data_dir))
    wins = WI.scoring_windows(rows, SERIES, ["date", "id"], F.col("split") == "horizon", steps)
    return wins.select("id", "store_nbr", "products", "date", F.col("window").cast("array<array<float>>"))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of consecutive training batches of 1,024 windows."""
    wins = sequence_windows(spark, data_dir)
    return WI.batch_profile(wins, ["store_nbr", "products", "date"]).select("batch", "samples", "steps", "features")


ONE_HOT_VOCABULARY_SQL = f"""
WITH c AS ({CLEAN_AND_SPLIT_SQL}),
v AS (SELECT DISTINCT 'products' AS "column", products AS value FROM c WHERE split = 'train' AND products IS NOT NULL
      UNION ALL SELECT DISTINCT 'city', city FROM c WHERE split = 'train' AND city IS NOT NULL)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1 AS INTEGER) AS position,
       "column" || '_' || value AS feature FROM v
"""
CYCLICAL_ENCODE_SQL = f"""
SELECT id, sin(2 * pi() * weekday / 7) AS sin_weekday, cos(2 * pi() * weekday / 7) AS cos_weekday,
       sin(2 * pi() * (month - 1) / 12) AS sin_month, cos(2 * pi() * (month - 1) / 12) AS cos_month
FROM ({CLEAN_AND_SPLIT_SQL})
"""
LOG_TRANSFORM_SQL = f"""
SELECT id, CASE WHEN sales > -1 THEN ln(1 + sales) END AS log_sales, CASE WHEN promo > -1 THEN ln(1 + promo) END AS log_promo
FROM ({CLEAN_AND_SPLIT_SQL})
"""
_STEP = "[promo::FLOAT, oil_price::FLOAT, holiday::INT::FLOAT, events::INT::FLOAT]"
SEQUENCE_WINDOWS_SQL = f"""
SELECT id, store_nbr, products, date, win AS "window", label FROM (
  SELECT id, store_nbr, products, date,
    list({_STEP}) OVER (PARTITION BY store_nbr, products ORDER BY date, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS win,
    row_number() OVER (PARTITION BY store_nbr, products ORDER BY date, id) AS rn,
    CASE WHEN sales > -1 THEN ln(1 + sales) END AS label
  FROM ({CLEAN_AND_SPLIT_SQL}) WHERE split = 'train') WHERE rn > 30
"""
SCORING_WINDOWS_SQL = f"""
SELECT id, store_nbr, products, date, CASE WHEN rn > 30 THEN win END AS "window" FROM (
  SELECT id, store_nbr, products, date, split,
    list({_STEP}) OVER (PARTITION BY store_nbr, products ORDER BY date, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS win,
    row_number() OVER (PARTITION BY store_nbr, products ORDER BY date, id) AS rn
  FROM ({CLEAN_AND_SPLIT_SQL})) WHERE split = 'horizon'
"""
BATCH_PROFILE_SQL = f"""
SELECT (pos // 1024)::BIGINT AS batch, count(*) AS samples, 30 AS steps, 4 AS features FROM (
  SELECT row_number() OVER (ORDER BY store_nbr, products, date) - 1 AS pos FROM ({SEQUENCE_WINDOWS_SQL})) GROUP BY 1
"""
FEATURE_DRIFT_SQL = f"""
WITH c AS (SELECT c.*, coalesce(o.part, 'horizon') AS part FROM ({CLEAN_AND_SPLIT_SQL}) c LEFT JOIN ({SPLIT_ORDERED_SQL}) o USING (id)),
v AS (FROM (
  SELECT part, round(CASE WHEN promo > -1 THEN ln(1 + promo) END, 9) AS promo_log, round(oil_price, 9) AS oil_price,
         holiday::INT::DOUBLE AS holiday, events::INT::DOUBLE AS events, store_nbr::DOUBLE AS store_nbr, year::DOUBLE AS year,
         day::DOUBLE AS day, round(sin(2 * pi() * weekday / 7), 9) AS sin_weekday, round(cos(2 * pi() * weekday / 7), 9) AS cos_weekday,
         round(sin(2 * pi() * (month - 1) / 12), 9) AS sin_month, round(cos(2 * pi() * (month - 1) / 12), 9) AS cos_month
  FROM c) UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FE.CANDIDATES)}))),
points AS (SELECT DISTINCT feature, x FROM v WHERE x IS NOT NULL),
parts AS (SELECT unnest(['train', 'validation', 'test', 'horizon']) AS part),
counts AS (SELECT feature, part, x, count(*) AS m FROM v WHERE x IS NOT NULL GROUP BY ALL),
shares AS (SELECT feature, part, x, sum(coalesce(m, 0)) OVER (PARTITION BY feature, part ORDER BY x)
                  / nullif(sum(coalesce(m, 0)) OVER (PARTITION BY feature, part), 0) AS share
           FROM points CROSS JOIN parts LEFT JOIN counts USING (feature, part, x)),
apart AS (SELECT o.feature, o.part, max(abs(o.share - t.share)) AS distance FROM shares o
          JOIN shares t ON t.feature = o.feature AND t.x = o.x AND t.part = 'train' WHERE o.part <> 'train' GROUP BY ALL),
bounds AS (SELECT feature, min(x) AS low, max(x) AS high FROM v WHERE part = 'train' GROUP BY feature)
SELECT v.feature, v.part, count(x) AS n, count(*) - count(x) AS nulls, any_value(distance) AS distance,
       avg((x < low OR x > high)::INT) AS outside
FROM v JOIN bounds USING (feature) LEFT JOIN apart ON apart.feature = v.feature AND apart.part = v.part
WHERE v.part <> 'train' GROUP BY ALL
"""
