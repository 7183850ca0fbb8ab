"""Exercise recognition from aligned motion windows.

The aligned, session-clipped samples (the rows ingest stores) are tagged with
the exercise of the label segment they fall in, cut into fixed windows of
``window_us`` per (subject, session), and summarised per window by plain
aggregates: per channel mean, spread, minimum and maximum, and the mean and
spread of the accelerometer and gyroscope magnitudes. A window's label is its
most frequent code (rest counts as a code; ties go to the lowest).

A random forest learns code from features. Accuracy is measured on held-out
subjects: subjects are split into ``folds`` groups by a hash of their id, and
each group's windows are predicted by a forest trained on the other groups,
so every window gets exactly one prediction from a model that never saw its
subject.

Scale. The window features are one ``groupBy`` keyed by (subject, session,
window), with partial aggregation before the shuffle, so a subject holding a
third of all samples spreads over as many tasks as it has windows. The
feature table (about one row per 200 samples) is checkpointed once in the
shared checkpoint folder and read by every fold; forest training is
distributed by MLlib.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.constants import ACC_CHANNELS, CHANNELS, GYRO_CHANNELS

#: Window length: 2 s, i.e. 200 ticks of the 100 Hz grid.
WINDOW_US = 2_000_000

#: Number of subject groups for held-out scoring.
FOLDS = 3

#: Code used for rest (label NULL) inside the classifier; exercise codes are positive.
REST_CODE = 0

KEYS = ("id", "session")


def _clean(c: Column) -> Column:
    """NaN as NULL, so aggregates skip it like a missing value."""
    return F.when(~F.isnan(c), c)


def _magnitude(channels: tuple[str, ...]) -> Column:
    return F.sqrt(sum(_clean(F.col(c)) * _clean(F.col(c)) for c in channels))


def feature_names() -> list[str]:
    names = [f"{stat}_{c}" for c in CHANNELS for stat in ("mean", "std", "min", "max")]
    names += [f"{stat}_{m}" for m in ("acc_mag", "gyro_mag") for stat in ("mean", "std")]
    return names


def window_features(tagged: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """One row per (id, session, window) of tagged samples.

    ``tagged`` has id, session, ts, the six channels and ``exercise_id`` (NULL
    for rest). Columns: id, session, window_start, n_samples, exercise_id (the
    window's most frequent code, NULL for rest), pure (every sample has that
    code) and the features of :func:`feature_names` (NULL replaced by 0).
    """
    code = F.coalesce(F.col("exercise_id"), F.lit(REST_CODE))
    window = F.floor(F.unix_micros("ts") / F.lit(int(window_us))).cast("long")
    staged = tagged.select(
        *KEYS, "ts", window.alias("window"), code.alias("code"),
        *[_clean(F.col(c)).alias(c) for c in CHANNELS],
        _magnitude(ACC_CHANNELS).alias("acc_mag"), _magnitude(GYRO_CHANNELS).alias("gyro_mag"))
    aggs = []
    for c in CHANNELS:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}"),
                 F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    for m in ("acc_mag", "gyro_mag"):
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_pop(m).alias(f"std_{m}")]
    per_window = staged.groupBy(*KEYS, "window").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_samples"),
        F.mode("code", deterministic=True).alias("code"),
        (F.min("code") == F.max("code")).alias("pure"),
        *aggs)
    start = F.timestamp_micros(F.col("window") * F.lit(int(window_us)))
    label = F.when(F.col("code") != F.lit(REST_CODE), F.col("code"))
    return per_window.select(
        *KEYS, start.alias("window_start"), "first_ts", "last_ts", "n_samples", label.alias("exercise_id"), "code", "pure",
        *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in feature_names()])


def subject_fold(folds: int = FOLDS) -> Column:
    """Held-out group of a subject: a hash of its id, so the split is stable across runs
    and needs no list of subjects."""
    return F.pmod(F.xxhash64(F.col("id")), F.lit(int(folds))).cast("int")


def forest(num_trees: int = 40, max_depth: int = 10, seed: int = 17) -> Pipeline:
    """Code indexer, feature vector and random forest, fitted per fold."""
    return Pipeline(stages=[
        StringIndexer(inputCol="code", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=feature_names(), outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                               maxDepth=max_depth, seed=seed),
    ])


def predicted_code(model: PipelineModel) -> Column:
    """The exercise code that a fitted forest predicts for a row; NULL means rest."""
    codes = F.array(*[F.lit(int(c)) for c in model.stages[0].labels])
    code = F.element_at(codes, F.col("prediction").cast("int") + 1)
    return F.when(code != F.lit(REST_CODE), code)


def predict_windows(labelled: DataFrame, unlabelled: DataFrame, **forest_params) -> DataFrame:
    """``unlabelled`` windows with ``predicted_id``, from a forest trained on all ``labelled`` ones.

    Both come from :func:`window_features`. Where the labelled windows know fewer than two codes there
    is nothing to tell apart, and every window gets the one code, or rest.
    """
    codes = [r["code"] for r in labelled.select("code").distinct().limit(2).collect()]
    if len(codes) < 2:
        known = [c for c in codes if c != REST_CODE]
        return unlabelled.withColumn("predicted_id", F.lit(known[0] if known else None).cast("int"))
    as_text = F.col("code").cast("string")
    model = forest(**forest_params).fit(labelled.withColumn("code", as_text))
    # The indexer knows only codes it was fitted on; the true code of these windows is not used.
    scored = model.transform(unlabelled.withColumn("code", F.lit(model.stages[0].labels[0])))
    return scored.select(*[c for c in unlabelled.columns if c != "code"], predicted_code(model).cast("int").alias("predicted_id"))


def held_out_predictions(features: DataFrame, folds: int = FOLDS, parallelism: int = FOLDS,
                         **forest_params) -> DataFrame:
    """Predict every window with a forest trained on the other subject groups.

    ``features`` comes from :func:`window_features` and should be materialized
    (it is read once per fold); up to ``parallelism`` folds are fitted at once.
    Columns: id, session, window_start, n_samples, pure, fold, exercise_id,
    predicted_id (NULL means rest), confidence (the forest's probability for
    its prediction) and correct.
    """
    staged = features.withColumn("fold", subject_fold(folds)).withColumn("code", F.col("code").cast("string"))
    present = sorted(r["fold"] for r in staged.select("fold").distinct().collect())
    if len(present) < 2:
        raise ValueError("held-out scoring needs subjects in at least two groups")

    def fit_fold(fold: int) -> DataFrame:
        model = forest(**forest_params).fit(staged.where(F.col("fold") != F.lit(fold)))
        scored = model.transform(staged.where(F.col("fold") == F.lit(fold)))
        return scored.select(
            *KEYS, "window_start", "n_samples", "pure", "fold", "exercise_id",
            predicted_code(model).alias("predicted_id"),
            F.array_max(vector_to_array("probability")).alias("confidence"))

    # Folds are independent fits over a small table; as in MLlib's CrossValidator, they are
    # submitted from parallel threads so their jobs share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=min(len(present), parallelism)) as pool:
        parts = list(pool.map(fit_fold, present))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("correct", F.col("exercise_id").eqNullSafe(F.col("predicted_id")))


def recognition_scores(predictions: DataFrame) -> DataFrame:
    """Per true code (NULL = rest): windows, correct predictions and recall."""
    return (predictions.groupBy("exercise_id")
            .agg(F.count(F.lit(1)).alias("n_windows"),
                 F.sum(F.col("correct").cast("int")).alias("n_correct"))
            .withColumn("recall", F.col("n_correct") / F.col("n_windows")))
