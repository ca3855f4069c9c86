"""Job registry, grouped by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsefold.plans.intake import files, hdf5_folder, uploads, validation
from pulsefold.plans.models import (
    activity,
    anomalies,
    baselines,
    calibration,
    change_points,
    imputation,
    states,
)
from pulsefold.plans.publishing import daily, documents, minutes, requests, reuploads
from pulsefold.plans.quality import clocks, coverage, identities, repeats, units
from pulsefold.plans.signals import heart_rate, movement, thinning, walking
from pulsefold.plans.stages import flat_stages, grouped_stages
from pulsefold.plans.study import estimates, heart, sleep, wear
from pulsefold.streaming import flat_samples, grouped_samples, new_files, notices

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "intake": [
        hdf5_folder.ingest_hdf5_folder,
        files.ingest_grouped_files,
        files.ingest_flat_files,
        files.grouped_file_manifest,
        files.flat_file_manifest,
        validation.validate_grouped,
        validation.validate_flat,
        validation.intake_summary,
        uploads.discover_recordings,
        uploads.parse_upload_paths,
        uploads.upload_reconciliation,
        uploads.upload_delays,
    ],
    "publishing": [
        documents.hdf5_folder_to_json,
        documents.grouped_files_to_json,
        documents.flat_files_to_json,
        requests.convert_listed_files,
        documents.write_documents,
        documents.export_grouped_documents,
        documents.export_flat_documents,
        documents.grouped_run_report,
        documents.flat_run_report,
        documents.load_published_documents,
        documents.load_document_folder,
        minutes.downsample_grouped,
        minutes.downsample_flat,
        daily.publish_minute_table,
        minutes.grouped_coarser_buckets,
        reuploads.merge_reuploaded_minutes,
    ],
    "stages": [
        grouped_stages.resolve_pin,
        grouped_stages.minute_spine,
        grouped_stages.minute_mean,
        grouped_stages.minute_event_count,
        grouped_stages.combine_channels,
        grouped_stages.align_to_spine,
        grouped_stages.first_minute,
        flat_stages.resolve_device_id,
        flat_stages.sample_times,
        flat_stages.minute_rollup,
        flat_stages.order_records,
    ],
    "quality": [
        coverage.sample_accounting,
        coverage.channel_coverage,
        coverage.channel_minutes,
        clocks.sensor_gaps,
        clocks.sampling_rates,
        clocks.clock_jumps,
        clocks.step_counter_check,
        repeats.collapse_repeated_samples,
        repeats.duplicate_recordings,
        repeats.overlapping_recordings,
        identities.pin_folder_check,
        identities.linked_identities,
        units.acceleration_unit_check,
    ],
    "signals": [
        heart_rate.time_weighted_heart_rate,
        heart_rate.despiked_heart_rate,
        heart_rate.smoothed_heart_rate,
        heart_rate.fill_heart_rate_gaps,
        thinning.heart_rate_plot_points,
        thinning.compress_heart_rate,
        walking.heart_rate_at_steps,
        walking.walking_bouts,
        walking.heart_rate_recovery,
        movement.flat_minute_stats,
        movement.movement_intensity,
        movement.movement_rhythm,
        movement.non_wear_periods,
    ],
    "study": [
        wear.wearer_timeline,
        wear.wearer_days,
        wear.wear_compliance,
        wear.watch_agreement,
        heart.resting_heart_rate,
        heart.heart_rate_zones,
        heart.hourly_profile,
        sleep.sleep_periods,
        estimates.approx_heart_rate_percentiles,
        estimates.approx_active_wearers,
    ],
    "models": [
        baselines.clipped_heart_rate_baseline,
        baselines.heart_rate_response,
        calibration.accelerometer_offsets,
        change_points.heart_rate_change_points,
        activity.activity_classifier,
        imputation.impute_heart_rate,
        states.minute_states,
        anomalies.unusual_recordings,
    ],
    "streaming": [
        new_files.process_new_recordings,
        new_files.process_new_grouped_files,
        new_files.process_new_flat_files,
        grouped_samples.stream_grouped_minutes,
        grouped_samples.stream_sliding_activity,
        grouped_samples.stream_wear_sessions,
        flat_samples.stream_flat_minutes,
        flat_samples.stream_heart_rate_alerts,
        notices.stream_upload_counts,
        notices.stream_silent_watches,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
