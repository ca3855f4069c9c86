"""Deduplicate samples, and detect duplicate files and overlapping recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import is_usable_time, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import finite_or_null
from pulsefold.layouts import GROUPED
from pulsefold.operators.groups import join_back, spread
from pulsefold.operators.timeline import filter_known_wearers
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize, resolve_output_folder


def collapse_repeated_samples(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings into `cleaned_grouped_samples` and return the rows that had duplicates.

    Readings with the same recording, channel and timestamp are replaced by the mean of their
    distinct finite values. All other rows are unchanged, notably steps, since two step events can
    share a timestamp.
    """
    samples = read_table(spark, data, "grouped_samples")
    dedup_keys = ["recording_id", "channel", "t"]
    is_reading = (F.col("channel").isin("acc", "hr") & is_usable_time("t")).eqNullSafe(
        True
    )
    deduplicated = (
        samples.filter(is_reading)
        .groupBy(*dedup_keys, "value")
        .count()
        .withColumn("finite", finite_or_null("value"))
        .groupBy(*dedup_keys)
        .agg(
            *alias_columns(
                copies="sum(count)",
                distinct_values="count(finite)",
                value="if(sum(count) = 1, max(value), avg(finite))",
            )
        )
        # Co-locate each hour's readings so downstream jobs can pre-aggregate before shuffling.
        .repartition("recording_id", F.floor(F.col("t") / 3600))
        .sortWithinPartitions(*dedup_keys)
    )
    cleaned = deduplicated.unionByName(
        samples.filter(~is_reading), allowMissingColumns=True
    )
    stored = write_table(
        cleaned, resolve_output_folder(spark, output_dir), "cleaned_grouped_samples"
    )
    return stored.filter("copies > 1")


def duplicate_recordings(spark: SparkSession, data: Tables) -> DataFrame:
    """Find grouped recordings with identical samples, and mark one in each set as the original.

    Recordings are compared by sample count and two independent sums of 64-bit row hashes. The sums
    ignore order but not duplicate rows, and are aggregated map-side, so no samples are shuffled.
    """
    # xxhash64 skips nulls, so replace them with NaN to keep a timestamp from colliding with a value.
    # Adding zero normalises -0.0 to 0.0.
    hash_input = (
        "channel, coalesce(t + 0, double('nan')), coalesce(value + 0, double('nan'))"
    )
    checksums = {
        f"sum_{seed}": f"sum(CAST(xxhash64({seed}, {hash_input}) AS decimal(28)))"
        for seed in (1, 2)
    }
    fingerprints = materialize(
        read_table(spark, data, "grouped_samples")
        .groupBy("recording_id")
        .agg(*alias_columns(samples="count(*)", **checksums))
    )
    duplicate_groups = (
        fingerprints.groupBy("samples", *checksums)
        .agg(*alias_columns(original="min(recording_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    return join_back(fingerprints, duplicate_groups, ["samples", *checksums]).select(
        "recording_id", "original", "copies", "samples"
    )


def overlapping_recordings(
    spark: SparkSession, data: Tables, pieces_per_task: int = 200
) -> DataFrame:
    """List pairs of a wearer's recordings whose published minutes overlap, with conflict counts.

    Recordings are split into hourly chunks and self-joined on wearer and hour, so the cost scales
    with actual overlaps rather than quadratically with a wearer's file count. A skewed hour with
    more than `pieces_per_task` chunks (e.g. from a file copied many times) is salted across tasks.
    """
    chunks = materialize(
        _build_hourly_chunks(filter_known_wearers(GROUPED.read_minutes(spark, data)))
    )

    def sum_over_overlap(measure: str, term: str) -> str:
        left, right = (
            f"slice({side}.{measure}, since - {side}.start + 1, shared)"
            for side in ("a", "b")
        )
        terms = f"zip_with({left}, {right}, (ours, theirs) -> {term})"
        return f"sum(aggregate({terms}, 0L, (sum, term) -> sum + coalesce(term, 0)))"

    return (
        _join_overlapping_chunks(chunks, pieces_per_task)
        .selectExpr("*", "greatest(a.start, b.start) AS since")
        .selectExpr("*", "least(a.end, b.end) - since + 1 AS shared")
        .groupBy(
            *alias_columns(recording_a="a.recording_id", recording_b="b.recording_id"),
            "pwid",
        )
        .agg(
            *alias_columns(
                first_minute=epoch_minute_to_timestamp(F.min("since")),
                shared_minutes="sum(shared)",
                hr_conflicts=sum_over_overlap("heart_rate", "int(ours != theirs)"),
                double_steps=sum_over_overlap(
                    "step_count", "least(coalesce(ours, 0), coalesce(theirs, 0))"
                ),
            )
        )
    )


def _build_hourly_chunks(minutes: DataFrame) -> DataFrame:
    """Group minutes by recording and hour, with `start`, `end` and an array for each measure."""
    sorted_minutes = (
        "sort_array(collect_list(struct(epoch_minute, heart_rate, step_count)))"
    )
    return (
        minutes.groupBy(
            "recording_id", "pwid", F.expr("floor(epoch_minute / 60) AS hour")
        )
        .agg(
            *alias_columns(
                start="min(epoch_minute)",
                end="max(epoch_minute)",
                minutes=sorted_minutes,
            )
        )
        .selectExpr("* EXCEPT (minutes)", "minutes.heart_rate", "minutes.step_count")
    )


def _join_overlapping_chunks(chunks: DataFrame, pieces_per_task: int) -> DataFrame:
    """Pair each wearer's overlapping chunks as `a` and `b`, using a salted self-join."""
    multi_chunk_hours = chunks.groupBy("pwid", "hour").count().filter("count > 1")
    candidates = join_back(chunks, multi_chunk_hours, ["pwid", "hour"])
    num_salts = f"ceil(count / {pieces_per_task})"
    join_keys = ["pwid", "hour", "slice"]
    a = candidates.selectExpr(
        "*", f"pmod(xxhash64(recording_id), {num_salts}) AS slice"
    )
    b = candidates.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS slice")
    return (
        spread(a, *join_keys)
        .alias("a")
        .join(b.alias("b").hint("merge"), join_keys)
        .filter(
            "a.recording_id < b.recording_id AND a.start <= b.end AND b.start <= a.end"
        )
    )
