"""Next-day direction model: labels, training rows, encoding, training and scoring.

One random-forest classifier serves all tickers.  Its inputs are the eight daily
numbers followed by one 0/1 indicator per ticker known at training time; a ticker
the model never saw gets all-zero indicators.  The encoding is an MLlib pipeline
(string index, one-hot, assemble, forest) saved with its ticker list, so scoring
a whole feature table is one ``transform`` on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.watchlist import bounded_broadcast
from marketlens.schemas import MODEL_INPUTS
from marketlens.session import shared_dir

KEY = ["ticker", "date"]

# Forest settings: the library's defaults, chosen for a small, noisy training set.
NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42
# Number of trees and greatest depth of the forests that tuning compares.
FOREST_SETTINGS = ((20, 5), (20, 10), (100, 5), (100, 10))
# Training rows per partition; the training set is split into as many partitions as needed.
TRAIN_ROWS_PER_PARTITION = 20_000


def next_day_label(features: DataFrame) -> DataFrame:
    """Add ``label``: 1 when the ticker's next day-row closes strictly higher, else 0.

    Null on a ticker's last row or when either close is null.  Computed over all
    feature rows, before any filtering, so "next" means the next trading row.
    """
    nxt = F.lead("day_close").over(Window.partitionBy("ticker").orderBy("date"))
    return features.withColumn("label", (nxt > F.col("day_close")).cast("int"))


def complete_inputs():
    ok = None
    for c in MODEL_INPUTS:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return ok


def training_set(labelled: DataFrame, sentiment: DataFrame, *keep: str) -> DataFrame:
    """Days with both price and news, a known label and all eight inputs.

    Further columns of ``labelled`` named in ``keep`` are passed on.
    """
    with_news = labelled.join(sentiment.select(*KEY), KEY, "left_semi")
    return with_news.where(F.col("label").isNotNull() & complete_inputs()).select(
        *KEY, *MODEL_INPUTS, "label", *keep
    )


def one_hot_ticker(features: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """Add ``indicators``: ``size`` 0/1 entries, 1 at the row's ticker's position.

    ``known`` has (pos, ticker) for the known tickers in ascending order; a ticker
    not among them gets all zeros.  The known list is bounded by the number of
    listed tickers, so it is broadcast after its size check.
    """
    positions = bounded_broadcast(known.select("ticker", F.col("pos").alias("_pos")))
    joined = features.join(positions, "ticker", "left")
    if size == 0:
        indicators = F.array().cast("array<int>")
    else:
        indicators = F.transform(
            F.sequence(F.lit(1), F.lit(size)),
            lambda i: F.when(i == F.col("_pos"), 1).otherwise(0),
        )
    return joined.withColumn("indicators", indicators).drop("_pos")


def align_features(encoded: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """``features``: the model inputs as doubles (absent ones 0, nulls kept), then indicators."""
    numbers = [
        (F.col(c) if c in encoded.columns else F.lit(0)).cast("double") for c in inputs
    ]
    present = [F.col(c).isNotNull() for c in inputs if c in encoded.columns]
    complete = F.lit(True)
    for cond in present:
        complete = complete & cond
    return encoded.select(
        *KEY,
        F.concat(F.array(*numbers), F.col("indicators").cast("array<double>")).alias("features"),
        complete.alias("complete"),
    )


def direction_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                       seed: int = SEED) -> Pipeline:
    """Ticker index and one-hot (unknown tickers all zero), assembly, random forest."""
    indexer = StringIndexer(
        inputCol="ticker",
        outputCol="ticker_index",
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    # The index keeps unseen tickers in one extra, last slot; dropping the last slot
    # leaves one indicator per known ticker and all zeros for an unseen one.
    encoder = OneHotEncoder(
        inputCols=["ticker_index"], outputCols=["ticker_vector"], dropLast=True
    )
    assembler = VectorAssembler(
        inputCols=[*MODEL_INPUTS, "ticker_vector"], outputCol="features", handleInvalid="keep"
    )
    # A larger node-statistics budget grows more nodes per pass over the data, and
    # cached node ids spare re-walking the trees on every pass.
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    return Pipeline(stages=[indexer, encoder, assembler, forest])


class TrainingDataError(ValueError):
    """The training set is empty or has a single class."""


@dataclass
class TrainedModel:
    model: PipelineModel
    training_rows: int
    up_rows: int

    @property
    def tickers(self) -> list[str]:
        return list(self.model.stages[0].labelsArray[0])

    @property
    def feature_names(self) -> list[str]:
        return [*MODEL_INPUTS, *[f"ticker_{t}" for t in self.tickers]]


def train_direction_model(training: DataFrame, **forest) -> TrainedModel:
    """Fit the direction forest; fails clearly on an empty or one-class training set.

    The rows are hash-partitioned and sorted on (ticker, date) first, so repeated
    runs see the same partitions in the same order and the seeded forest repeats;
    the partition count follows the row count, so a small set is not spread thin.
    """
    # The checks, the partitioning and the fit all read the rows: compute them once.
    training = training.persist()
    try:
        counts = training.agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("up")
        ).first()
        n, up = int(counts["n"]), int(counts["up"])
        if n == 0:
            raise TrainingDataError("the training set is empty")
        if up in (0, n):
            raise TrainingDataError("the training set has a single class")
        partitions = -(-n // TRAIN_ROWS_PER_PARTITION)
        ordered = (
            training.repartition(partitions, *KEY)
            .sortWithinPartitions(*KEY)
            .withColumn("label", F.col("label").cast("double"))
        )
        model = direction_pipeline(**forest).fit(ordered)
    finally:
        training.unpersist()
    return TrainedModel(model=model, training_rows=n, up_rows=up)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``prediction`` (1 = up), ``prob_up`` and ``status`` for every feature row.

    Rows missing one of the eight inputs are not scored: both outputs are null and
    ``status`` is ``insufficient_history``.  An input column the rows lack
    altogether is taken as 0, as the model's input order requires a value there.
    """
    present = features
    for c in MODEL_INPUTS:
        if c not in present.columns:
            present = present.withColumn(c, F.lit(0).cast("double"))
    complete = complete_inputs()
    scored = model.transform(present)
    prob_up = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *[c for c in features.columns],
        F.when(complete, F.col("prediction").cast("int")).alias("prediction"),
        F.when(complete, prob_up).alias("prob_up"),
        F.when(complete, F.lit("ok")).otherwise(F.lit("insufficient_history")).alias("status"),
    )


def prediction_confidence(scored: DataFrame) -> DataFrame:
    """``direction`` UP or DOWN and ``confidence`` in percent, one decimal."""
    up = F.col("prediction") == 1
    return scored.withColumn(
        "direction", F.when(up, "UP").when(F.col("prediction").isNotNull(), "DOWN")
    ).withColumn(
        "confidence",
        F.round(F.when(up, F.col("prob_up")).otherwise(1 - F.col("prob_up")) * 100, 1),
    )


def label_balance(training: DataFrame) -> DataFrame:
    """Per ticker: training rows, up days and their share, to spot one-sided tickers."""
    return training.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.sum("label").cast("bigint").alias("up_rows"),
        F.avg(F.col("label").cast("double")).alias("up_share"),
    )


def _walk_forward(rows: DataFrame, **forest) -> Iterator[tuple]:
    """Per month but the first: its first day, the rows known before it, its own rows and the model
    trained on the known ones, or None if they don't allow one.

    The loop is as long as the calendar, not the data.
    """
    month = F.to_date(F.date_trunc("month", "date"))
    rows = rows.persist()
    try:
        months = sorted(r[0] for r in rows.select(month).distinct().collect())
        for cut in months[1:]:
            known = rows.where((F.col("date") < F.lit(cut)) & (F.col("next_date") < F.lit(cut)))
            try:
                model = train_direction_model(known.drop("next_date"), **forest).model
            except TrainingDataError:
                model = None  # this month has no model; the others go on
            yield cut, known, rows.where(month == F.lit(cut)), model
    finally:
        rows.unpersist()


def direction_backtest(rows: DataFrame, **forest) -> DataFrame:
    """Accuracy by month of models that know only the days before it.

    ``rows`` is a training set with ``next_date``, the day that decides the label.
    """
    results = []
    for cut, known, test, model in _walk_forward(rows, **forest):
        right = F.lit(None).cast("int")
        if model:
            test = score(model, test)
            right = (F.col("prediction") == F.col("label")).cast("int")
        n, up, correct = test.agg(F.count(F.lit(1)), F.sum("label"), F.sum(right)).first()
        accuracy = None if correct is None else correct / n
        results.append((cut, known.count(), n, up, correct, accuracy))
    return rows.sparkSession.createDataFrame(
        results, "cut date, train_rows bigint, test_rows bigint, test_up_rows bigint, "
                 "correct bigint, accuracy double"
    )


def compare_forests(rows: DataFrame, settings: Iterable[tuple[int, int]] = FOREST_SETTINGS
                    ) -> tuple[DataFrame, tuple[int, int] | None]:
    """Backtest accuracy of forests by number of trees and greatest depth, and the best of them.

    ``rows`` is as in :func:`direction_backtest`.  Of equally accurate forests the one with fewer
    trees is best, then the shallower one; none is if no month had a model.
    """
    spark: SparkSession = rows.sparkSession
    shared_dir(spark)
    rows = rows.checkpoint()
    results = []
    for trees, depth in sorted(set(settings)):
        tested = direction_backtest(rows, num_trees=trees, max_depth=depth).where("correct IS NOT NULL")
        n, correct = tested.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("test_rows", "correct")]).first()
        results.append((trees, depth, n, correct, correct / n if n else None))
    # The settings are in order, and max keeps the first of equals.
    best = max((r for r in results if r[2]), key=lambda r: r[4], default=None)
    compared = spark.createDataFrame(
        [(*r, r is best) for r in results],
        "trees int, depth int, test_rows bigint, correct bigint, accuracy double, chosen boolean",
    )
    return compared, best and best[:2]


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """How often the price rose at each ``prob_up``, as a function that never falls.

    None if ``scored`` has no rows to learn from.
    """
    learned = scored.select("prob_up", F.col("label").cast("double").alias("label"))
    if learned.isEmpty():
        return None
    return IsotonicRegression(featuresCol="prob_up", predictionCol="calibrated_up").fit(learned)


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``calibrated_up`` and ``confidence``, the percentage for the predicted direction.

    Both are null without a calibration and for rows that the model did not score.
    """
    up = F.lit(None).cast("double")
    if calibration:
        # The calibration takes no nulls; -1 stands for them and is taken out again.
        filled = scored.withColumn("prob_up", F.coalesce("prob_up", F.lit(-1.0)))
        scored = calibration.transform(filled).withColumn("prob_up", F.expr("nullif(prob_up, -1)"))
        up = F.when(F.col("prob_up").isNotNull(), F.col("calibrated_up"))
    share = F.when(F.col("prediction") == 1, F.col("calibrated_up")).otherwise(1 - F.col("calibrated_up"))
    return scored.withColumn("calibrated_up", up).withColumn("confidence", F.round(100 * share, 1))


def calibrated_backtest(rows: DataFrame, **forest) -> tuple[DataFrame, IsotonicRegressionModel | None]:
    """Every backtest prediction with a confidence learned from earlier months only, and a
    calibration learned from all months, for forecasts to come.

    ``rows`` is as in :func:`direction_backtest`.  A prediction teaches a later month only if the day
    that decides it lies before that month.
    """
    spark: SparkSession = rows.sparkSession
    shared_dir(spark)
    columns = ["cut", *KEY, "label", "prediction", "prob_up"]
    earlier = spark.createDataFrame(
        [], "cut date, ticker string, date date, label int, prediction int, prob_up double, next_date date"
    )
    months = [calibrate(earlier.select(*columns), None)]
    for cut, _, test, model in _walk_forward(rows, **forest):
        if model:
            # Later months learn from these rows: score them once.
            scored = (
                score(model, test).withColumn("cut", F.lit(cut))
                .select(*columns, "next_date").checkpoint()
            )
            known = earlier.where(F.col("next_date") < F.lit(cut))
            months.append(calibrate(scored.select(*columns), fit_calibration(known)))
            earlier = earlier.union(scored)
    return reduce(DataFrame.union, months), fit_calibration(earlier)
