"""All batch jobs by name, for command-line runs and tests."""

from __future__ import annotations

from keyedflow.plans import feed, readings, streams, text

BATCH_JOBS = {
    "gateway_quality_job": feed.gateway_quality_job,
    "rolling_max_by_per_source": feed.rolling_max_by_per_source,
    "lateness_bounds_job": readings.lateness_bounds_job,
    "outlier_readings_job": readings.outlier_readings_job,
    "align_sensors_job": readings.align_sensors_job,
    "file_keywords_job": text.file_keywords_job,
    "exactly_once_readings_job": streams.exactly_once_readings_job,
    "project_id_temperature": readings.project_id_temperature,
    "custom_map": readings.custom_map,
    "split_tags": readings.split_tags,
    "select_high": readings.select_high,
    "select_high_low": readings.select_high_low,
    "custom_route_selector": readings.custom_route_selector,
    "connect_comap": readings.connect_comap,
    "union_routes": readings.union_routes,
    "fan_out_routes": readings.fan_out_routes,
    "render_labelled_readings": readings.render_labelled_readings,
    "print_routes_labelled": readings.print_routes_labelled,
    "rolling_max_by": readings.rolling_max_by,
    "rolling_reduce": readings.rolling_reduce,
    "rolling_latest_per_key": readings.rolling_latest_per_key,
    "key_by_expression": readings.key_by_expression,
    "custom_reduce": readings.custom_reduce,
    "tumbling_count_2s": readings.tumbling_count_2s,
    "tumbling_apply_10s": readings.tumbling_apply_10s,
    "custom_window": readings.custom_window,
    "sliding_count_15s_5s": readings.sliding_count_15s_5s,
    "session_count_10s": readings.session_count_10s,
    "tumbling_avg_10s": readings.tumbling_avg_10s,
    "warning_counts_per_window": readings.warning_counts_per_window,
    "arrival_window_count": readings.arrival_window_count,
    "count_window_avg": readings.count_window_avg,
    "tumbling_count_window": readings.tumbling_count_window,
    "custom_aggregate": readings.custom_aggregate,
    "collection_source": readings.collection_source,
    "readings_text_roundtrip": readings.readings_text_roundtrip,
    "tokenize_lines": text.tokenize_lines,
    "word_count_job": text.word_count_job,
    "word_count_by_file": text.word_count_by_file,
    "running_word_count": text.running_word_count,
    "custom_flat_map": text.custom_flat_map,
    "element_source": text.element_source,
    "text_roundtrip": text.text_roundtrip,
    "parse_readings": feed.parse_readings,
    "parse_readings_strict": feed.parse_readings_strict,
    "quarantine_bad_lines": feed.quarantine_bad_lines,
    "collection_print_job": readings.collection_print_job,
}

STREAM_JOBS = {
    "stream_rolling_max_by": streams.stream_rolling_max_by,
    "stream_rolling_reduce": streams.stream_rolling_reduce,
    "stream_latest_upsert": streams.stream_latest_upsert,
    "stream_count_window_avg": streams.stream_count_window_avg,
    "stream_route_union": streams.stream_route_union,
    "stream_fan_out_routes": streams.stream_fan_out_routes,
    "stream_tumbling_count_2s": streams.stream_tumbling_count_2s,
    "stream_tumbling_count_10s": streams.stream_tumbling_count_10s,
    "stream_sliding_count": streams.stream_sliding_count,
    "stream_session_count": streams.stream_session_count,
    "stream_late_drop_windows": streams.stream_late_drop_windows,
    "stream_wall_clock_windows": streams.stream_wall_clock_windows,
    "stream_word_totals": streams.stream_word_totals,
    "stream_word_count_job": streams.stream_word_count_job,
    "hottest_reading_job": streams.hottest_reading_job,
    "running_max_reduce_job": streams.running_max_reduce_job,
    "split_merge_job": streams.split_merge_job,
    "count_window_avg_job": streams.count_window_avg_job,
    "event_time_window_count_job": streams.event_time_window_count_job,
    "window_count_job": streams.window_count_job,
    "window_branches_job": streams.window_branches_job,
    "smoothed_temperature_job": streams.smoothed_temperature_job,
    "session_average_job": streams.session_average_job,
    "ingest_feed_job": streams.ingest_feed_job,
    "warning_episodes_job": streams.warning_episodes_job,
    "silent_sensors_job": streams.silent_sensors_job,
}
