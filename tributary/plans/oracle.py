"""DuckDB SQL stating the expected result of the jobs whose result SQL can state.

Each statement runs over views named after the input tables. The statements live
beside the jobs they describe; this module pairs each with its job, by job name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tributary.plans import (audience, brands, broker_log, catalogue as cat, coupons, graphs, hooks, ledger, location, registry, sensors, traffic,
                             user_mirror, visits, words)
from tributary.streaming import profiles

Job = Callable[[SparkSession, str], DataFrame]

CHECKS: dict[str, tuple[str, Job]] = {
    "traffic_extract": (traffic.EXTRACT_SQL, traffic.extract),
    "traffic_running_count": (traffic.RUNNING_COUNT_SQL, traffic.running_count),
    "traffic_top_speeds": (traffic.TOP_SPEEDS_SQL, traffic.top_speeds),
    "traffic_trajectory": (traffic.TRAJECTORY_SQL, traffic.trajectory),
    "traffic_monitor_transitions": (traffic.TRANSITIONS_SQL, traffic.monitor_transitions),
    "traffic_speed_change_alert": (traffic.SPEED_CHANGE_SQL, traffic.speed_change_alert),
    "traffic_delayed_alert": (traffic.DELAYED_ALERT_SQL, traffic.delayed_alert),
    "traffic_buffer_flush": (traffic.BUFFER_FLUSH_SQL, traffic.buffer_flush),
    "traffic_minute_cells": (traffic.MINUTE_CELLS_SQL, traffic.minute_cells),
    "traffic_car_names": (traffic.CAR_NAMES_SQL, traffic.car_names),
    "traffic_dynamic_names": (traffic.DYNAMIC_NAMES_SQL, traffic.dynamic_names),
    "traffic_speed_split": (traffic.SPEED_SPLIT_SQL, traffic.speed_split),
    "traffic_speed_outliers": (traffic.SPEED_OUTLIERS_SQL, traffic.speed_outliers),
    "traffic_monitor_buckets": (traffic.MONITOR_BUCKETS_SQL, traffic.monitor_buckets),
    "traffic_hourly_files": (traffic.HOURLY_SQL, traffic.hourly_lines),
    "car_registry_latest": (registry.LATEST_SQL, registry.latest),
    "car_registry_reconcile": (registry.RECONCILE_SQL, registry.reconcile),
    "log_resume_offsets": (broker_log.RESUME_OFFSETS_SQL, broker_log.resume_offsets),
    "log_seek": (broker_log.SEEK_SQL, broker_log.seek),
    "log_decode": (broker_log.DECODE_SQL, broker_log.decode),
    "daily_counts_report": (broker_log.DAILY_COUNTS_SQL, broker_log.daily_counts),
    "sensor_stats": (sensors.STATS_SQL, sensors.stats),
    "sensor_histogram_even": (sensors.HISTOGRAM_EVEN_SQL, sensors.histogram_even),
    "sensor_histogram_edges": (sensors.HISTOGRAM_EDGES_SQL, sensors.histogram_edges),
    "sensor_running_min": (sensors.RUNNING_MIN_SQL, sensors.running_min),
    "sensor_running_max_by": (sensors.RUNNING_MAX_BY_SQL, sensors.running_max_by),
    "sensor_max_with_latest": (sensors.MAX_WITH_LATEST_SQL, sensors.max_with_latest),
    "sensor_value_jump_alert": (sensors.VALUE_JUMP_SQL, sensors.value_jump_alert),
    "sensor_count_window": (sensors.COUNT_WINDOW_SQL, sensors.count_window),
    "sensor_latest_upsert": (sensors.LATEST_SQL, sensors.latest_values),
    "sensor_split_high_low": (sensors.SPLIT_SQL, sensors.split_high_low),
    "sensor_tumbling_window": (sensors.TUMBLING_SQL, sensors.tumbling_window),
    "sensor_window_process": (sensors.WINDOW_PROCESS_SQL, sensors.window_process),
    "sensor_sliding_window": (sensors.SLIDING_SQL, sensors.sliding_window),
    "sensor_session_window": (sensors.SESSION_SQL, sensors.session_window),
    "sensor_late_data": (sensors.LATE_DATA_SQL, sensors.late_data),
    "sensor_search_documents": (sensors.SEARCH_DOCUMENTS_SQL, sensors.search_documents),
    "brand_clean_numeric": (brands.CLEAN_NUMERIC_SQL, brands.clean_numeric),
    "brand_piecewise_score": (brands.PIECEWISE_SQL, brands.piecewise),
    "brand_weighted_score": (brands.WEIGHTED_SQL, brands.weighted),
    "brand_ratios": (brands.RATIOS_SQL, brands.ratios),
    "brand_global_stats": (brands.GLOBAL_STATS_SQL, brands.global_stats),
    "brand_max_value": (brands.MAX_VALUE_SQL, brands.max_value),
    "coupon_rows": (coupons.ROWS_SQL, coupons.rows),
    "coupon_filter_value": (coupons.FILTER_VALUE_SQL, coupons.filter_unpushed),
    "coupon_key_search": (coupons.KEY_SEARCH_SQL, coupons.key_search),
    "coupon_purge_rows": (coupons.PURGE_ROWS_SQL, coupons.purge_rows),
    "coupon_drop_cells": (coupons.DROP_CELLS_SQL, coupons.drop_cells),
    "coupon_outbox": (coupons.OUTBOX_SQL, coupons.outbox),
    "coupon_changes_since": (coupons.CHANGES_SINCE_SQL, coupons.changes_since),
    "user_wide_mirror": (user_mirror.USER_MIRROR_SQL, user_mirror.user_mirror),
    "location_visits_by_day": (visits.VISITS_SQL, visits.visits_by_day),
    "traffic_car_profile_stream": (traffic.CAMERA_LINES_SQL + profiles.CAR_PROFILE_SQL, profiles.car_profile_stream),
    "car_timeline_stream": (traffic.CAMERA_LINES_SQL + profiles.CAR_TIMELINE_SQL, profiles.car_timeline_stream),
    "traffic_archive_replay": (traffic.CAMERA_LINES_SQL + profiles.HOURLY_VOLUME_SQL, profiles.archive_replay),
    "traffic_buffer_flush_stream": (traffic.BUFFER_FLUSH_SQL, profiles.buffer_flush_stream),
    "sensor_late_data_stream": (sensors.LATE_DATA_SQL, profiles.late_data_stream),
    "traffic_cloned_plates": (traffic.CLONED_PLATES_SQL, traffic.cloned_plates),
    "coupon_json_batches": (coupons.JSON_BATCHES_SQL, coupons.json_batches),
    "ledger_distinct": (ledger.DISTINCT_SQL, ledger.distinct_rows),
    "ledger_cogroup": (ledger.COGROUP_SQL, ledger.cogroup),
    "ledger_refund_matching": (ledger.REFUND_MATCHING_SQL, ledger.refund_matching),
    "location_enrich": (location.ENRICH_SQL, location.location_enrich),
    "location_score_range": (location.SCORE_RANGE_SQL, location.score_range),
    "audience_tag_counts": (audience.TAG_COUNTS_SQL, audience.tag_counts),
    "tag_taxonomy_export": (audience.TAXONOMY_SQL, audience.taxonomy),
    "graph_degrees": (graphs.DEGREES_SQL, graphs.degrees),
    "graph_balanced_vertices": (graphs.BALANCED_SQL, graphs.balanced_vertices),
    "graph_triplets": (graphs.TRIPLETS_SQL, graphs.triplets),
    "graph_subgraph": (graphs.SUBGRAPH_SQL, graphs.subgraph),
    "graph_transition_weights": (graphs.TRANSITION_SQL, graphs.transition_weights),
    "graph_group_edges": (graphs.GROUP_EDGES_SQL, graphs.group_edges),
    "graph_neighbors": (graphs.NEIGHBORS_SQL, graphs.neighbors),
    "graph_oldest_follower": (graphs.OLDEST_FOLLOWER_SQL, graphs.oldest_follower),
    "graph_older_followers_mean_age": (graphs.OLDER_MEAN_AGE_SQL, graphs.older_followers_mean_age),
    "graph_components": (graphs.COMPONENTS_SQL, graphs.components),
    "document_word_count": (words.WORD_COUNT_SQL, words.document_word_count),
    "project": (cat.PROJECT_SQL, cat.project),
    "key_by": (cat.KEY_BY_SQL, cat.key_by),
    "map_values": (cat.MAP_VALUES_SQL, cat.map_values),
    "filter_rows": (cat.FILTER_ROWS_SQL, cat.filter_rows),
    "filter_key_range": (cat.FILTER_KEY_RANGE_SQL, cat.filter_key_range),
    "flat_map": (cat.FLAT_MAP_SQL, cat.flat_map),
    "flat_map_values": (cat.FLAT_MAP_VALUES_SQL, cat.flat_map_values),
    "join_inner": (cat.JOIN_INNER_SQL, cat.join_inner),
    "join_left": (cat.JOIN_LEFT_SQL, cat.join_left),
    "join_right": (cat.JOIN_RIGHT_SQL, cat.join_right),
    "join_full": (cat.JOIN_FULL_SQL, cat.join_full),
    "join_cross": (cat.JOIN_CROSS_SQL, cat.join_cross),
    "join_anti": (cat.JOIN_ANTI_SQL, cat.join_anti),
    "cogroup": (cat.COGROUP_SQL, cat.cogroup_three),
    "agg_count": (cat.AGG_COUNT_SQL, cat.agg_count),
    "agg_sum_mean": (cat.AGG_SUM_MEAN_SQL, cat.agg_sum_mean),
    "agg_min_max": (cat.AGG_MIN_MAX_SQL, cat.agg_min_max),
    "agg_spread": (cat.AGG_SPREAD_SQL, cat.agg_spread),
    "agg_reduce": (cat.AGG_REDUCE_SQL, cat.agg_reduce),
    "agg_reduce_by_key": (cat.AGG_REDUCE_BY_KEY_SQL, cat.agg_reduce_by_key),
    "agg_fold_by_key": (cat.AGG_FOLD_BY_KEY_SQL, cat.agg_fold_by_key),
    "agg_collect_by_key": (cat.AGG_COLLECT_BY_KEY_SQL, cat.agg_collect_by_key),
    "agg_count_by": (cat.AGG_COUNT_BY_SQL, cat.agg_count_by),
    "zip_with_index": (cat.ZIP_WITH_INDEX_SQL, cat.zip_with_index),
    "zip_by_position": (cat.ZIP_BY_POSITION_SQL, cat.zip_by_position),
    "adjacent_pairs": (cat.ADJACENT_PAIRS_SQL, cat.adjacent_pairs),
    "sort_by": (cat.SORT_BY_SQL, cat.sort_by),
    "top_k": (cat.TOP_K_SQL, cat.top_k),
    "take_first": (cat.TAKE_FIRST_SQL, cat.take_first),
    "lookup_key": (cat.LOOKUP_KEY_SQL, cat.lookup_key),
    "last_per_key": (cat.LAST_PER_KEY_SQL, cat.last_per_key),
    "layout_custom": (cat.LAYOUT_CUSTOM_SQL, cat.layout_custom),
    "union_all": (cat.UNION_ALL_SQL, cat.union_all),
    "distinct_rows": (cat.DISTINCT_ROWS_SQL, cat.distinct_rows),
    "intersect_rows": (cat.INTERSECT_SQL, cat.intersect_rows),
    "subtract_rows": (cat.SUBTRACT_SQL, cat.subtract_rows),
    "reconcile_ids": (cat.RECONCILE_IDS_SQL, cat.reconcile_ids),
    "json_extract": (cat.JSON_EXTRACT_SQL, cat.json_extract),
    "stream_iterate": (cat.STREAM_ITERATE_SQL, cat.stream_iterate),
    "stream_total_count": (cat.STREAM_TOTAL_COUNT_SQL, cat.stream_total_count),
    "stream_map_counts": (cat.STREAM_MAP_COUNTS_SQL, cat.stream_map_counts),
    "graph_reverse": (graphs.REVERSE_SQL, graphs.reverse),
    "graph_mask": (graphs.MASK_SQL, graphs.mask),
    "graph_join_vertices": (graphs.JOIN_VERTICES_SQL, graphs.join_vertices),
    "graph_vertex_aggregate": (graphs.VERTEX_AGGREGATE_SQL, graphs.vertex_aggregate),
    "graph_vertex_diff": (graphs.VERTEX_DIFF_SQL, graphs.vertex_diff),
    "graph_map": (graphs.MAP_SQL, graphs.mapped),
    "udf_scalar": (hooks.UDF_SCALAR_SQL, hooks.udf_scalar),
    "udf_aggregate": (hooks.UDF_AGGREGATE_SQL, hooks.udf_aggregate),
    "udf_pipe": (hooks.UDF_PIPE_SQL, hooks.udf_pipe),
    "graph_build": (graphs.BUILD_SQL, graphs.build),
    "graph_filter": (graphs.FILTER_SQL, graphs.filtered),
    "stream_running_sum": (traffic.RUNNING_SPEED_SUM_SQL, traffic.running_speed_sum),
}

STATEMENTS: dict[str, str] = {name: sql for name, (sql, _) in CHECKS.items()}
