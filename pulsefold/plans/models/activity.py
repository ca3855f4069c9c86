"""Train an activity classifier on wearers' diary labels."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.clock import MINUTES_PER_DAY, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.operators.groups import join_back
from pulsefold.operators.intervals import points_in_intervals
from pulsefold.operators.ordered import with_range_window
from pulsefold.plans.models.holdout import DEFAULT_TEST_FROM, is_held_out
from pulsefold.plans.signals.movement import read_minutes_with_movement
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize, resolve_output_folder

_MINUTE_KEY = ["recording_id", "epoch_minute"]
_SIGNALS = ("heart_rate", "step_count", "movement")
# Features are centered rolling means of each signal, over this many minutes on either side.
_WINDOW_RADII = (0, 1, 3)
_FEATURES = {
    f"{signal}_{radius}": (signal, radius)
    for signal in _SIGNALS
    for radius in _WINDOW_RADII
}
_ROWS_PER_PARTITION = 250_000
# Diary labels are free text, so training is limited to this many of the most frequent labels.
MAX_CLASSES = 100


def activity_classifier(
    spark: SparkSession,
    data: Tables,
    output_dir: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train a random forest on diary labels before `test_from` and classify all later flat minutes.

    Saves the pipeline as `activity_model` and writes its accuracy on labelled test minutes to
    `activity_accuracy`: one row per label, plus an overall row with a null label.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    minutes = materialize(
        build_activity_features(read_minutes_with_movement(spark, data))
    )
    labels = label_minutes(minutes, read_table(spark, data, "activity_labels"))
    minutes = materialize(minutes.join(labels, _MINUTE_KEY, "left"))
    test_minutes = minutes.filter(is_held_out(test_from))

    model = _train(minutes.filter(~is_held_out(test_from)).filter("label IS NOT NULL"))
    if model is None:
        predictions = test_minutes.selectExpr("*", "string(NULL) AS predicted")
    else:
        model.write().overwrite().save(f"{output_folder}/activity_model")
        predictions = model.transform(test_minutes)
    predictions = materialize(
        predictions.select(
            "recording_id",
            epoch_minute_to_timestamp("epoch_minute").alias("minute"),
            "label",
            "predicted",
        )
    )

    metrics = alias_columns(
        minutes="count(*)", accuracy="avg(int(predicted <=> label))"
    )
    accuracy = predictions.filter("label IS NOT NULL").rollup("label").agg(*metrics)
    write_table(accuracy, output_folder, "activity_accuracy")
    return predictions


def build_activity_features(minutes: DataFrame) -> DataFrame:
    """Build rolling mean features from flat minutes with movement, filling missing values with -1.

    Features are rounded so that floating-point summation order cannot change a prediction.
    """

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.round(F.avg(signal).over(window.rangeBetween(-radius, radius)), 6)
            for name, (signal, radius) in _FEATURES.items()
        }

    features = with_range_window(
        minutes.select(*_MINUTE_KEY, *_SIGNALS),
        ["recording_id"],
        "epoch_minute",
        build_rolling_means,
        block_width=MINUTES_PER_DAY,
        back=max(_WINDOW_RADII),
        ahead=max(_WINDOW_RADII),
    )
    return features.drop(*_SIGNALS).fillna(-1.0)


def label_minutes(minutes: DataFrame, diary: DataFrame) -> DataFrame:
    """Label each minute from the diary entries covering its midpoint; null if they conflict."""

    def first_minute_sql(timestamp_col: str) -> str:
        return f"bigint(ceil((CAST(unix_micros({timestamp_col}) AS decimal(20)) - 3e7BD) / 6e7BD))"

    spans = minutes.groupBy("recording_id").agg(
        *alias_columns(earliest="min(epoch_minute)", latest="max(epoch_minute)")
    )
    entries = (
        join_back(
            diary.dropna(subset=["activity", "ended_at"]), spans, ["recording_id"]
        )
        .selectExpr(
            "recording_id",
            "lower(trim(activity)) AS activity",
            f"greatest({first_minute_sql('started_at')}, earliest) AS start",
            f"least({first_minute_sql('ended_at')} - 1, latest) AS end",
        )
        .filter("start <= end")
    )
    return (
        points_in_intervals(
            entries, minutes.select(_MINUTE_KEY), ["recording_id"], "epoch_minute", 60
        )
        .filter("epoch_minute IS NOT NULL")
        .groupBy(*_MINUTE_KEY)
        .agg(
            *alias_columns(
                label="if(min(activity) = max(activity), min(activity), NULL)"
            )
        )
    )


def _train(examples: DataFrame) -> PipelineModel | None:
    labels_by_frequency = (
        examples.groupBy("label").count().orderBy(F.desc("count"), "label")
    )
    label_counts = dict(labels_by_frequency.take(MAX_CLASSES))
    if not label_counts:
        return None
    examples = examples.filter(F.col("label").isin(*label_counts))
    # The random forest samples per partition, so reproducibility needs deterministic partitioning.
    num_partitions = 1 + sum(label_counts.values()) // _ROWS_PER_PARTITION
    examples = examples.repartition(num_partitions, *_MINUTE_KEY).sortWithinPartitions(
        *_MINUTE_KEY
    )
    labels = sorted(label_counts)
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="label", outputCol="class"
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(labelCol="class", numTrees=20, maxDepth=6, seed=1),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(materialize(examples)))
