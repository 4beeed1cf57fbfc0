"""Command line: run one job over a folder of raw tables.

    python -m floeflow JOB FOLDER [--out DIR] [--show N]

Jobs that write (tables, exports, streams) write under ``--out`` (default: the
session's checkpoint folder); the job's result is shown or saved as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from floeflow.plans import archive, buoys, fields, floats, gliders, matchups, refresh, status, vendor, waves
from floeflow.streaming import jobs as streams

JOBS = {
    "buoy_obs": buoys.buoy_obs,
    "buoy_obs_ingest": buoys.buoy_obs_ingest,
    "buoy_platform_export": buoys.buoy_platform_export,
    "sensor_depth_pairing": buoys.sensor_depth_pairing,
    "registry_lookup": buoys.registry_lookup,
    "registry_normalise": buoys.registry_normalise,
    "bbox_filter": buoys.bbox_filter,
    "time_numbers": buoys.time_numbers,
    "valid_range_flags": buoys.valid_range_flags,
    "track_first_last": buoys.track_first_last,
    "coverage_bounds": buoys.coverage_bounds,
    "recent_window_display": buoys.recent_window_display,
    "window_missing_counts": buoys.window_missing_counts,
    "l1_archive_export": archive.l1_archive_export,
    "archive_attributes": archive.archive_attributes,
    "vendor_file_ingest": vendor.vendor_file_ingest,
    "float_message_decode": floats.float_message_decode,
    "payload_version_rejects": floats.payload_version_rejects,
    "float_name_parse": floats.float_name_parse,
    "float_burst_archive": floats.float_burst_archive,
    "float_picture_extract": floats.float_picture_extract,
    "backup_position": floats.backup_position,
    "ddmm_to_degrees": floats.ddmm_to_degrees,
    "packed_time_decode": floats.packed_time_decode,
    "relative_wind": floats.relative_wind,
    "met_height_by_record": floats.met_height_by_record,
    "met_screen": floats.met_screen,
    "wind_cap": floats.wind_cap,
    "relative_wind_class": floats.relative_wind_class,
    "wave_sentinels": floats.wave_sentinels,
    "reciprocal_wave_direction": floats.reciprocal_wave_direction,
    "moment_screen": floats.moment_screen,
    "wave_records_union": floats.wave_records_union,
    "wave_attenuation_fit": floats.wave_attenuation_fit,
    "ct_depths_by_sensor_count": floats.ct_depths_by_sensor_count,
    "ct_depth_inventory": floats.ct_depth_inventory,
    "float_ct_wide": floats.float_ct_wide,
    "float_obs_canonical": floats.float_obs_canonical,
    "bad_burst_filter": floats.bad_burst_filter,
    "drift_velocity": floats.drift_velocity,
    "drift_gap_screen": floats.drift_gap_screen,
    "float_track_compile": floats.float_track_compile,
    "payload_completeness": floats.payload_completeness,
    "latitude_aspect": floats.latitude_aspect,
    "drift_from_components": floats.drift_from_components,
    "fleet_status": floats.fleet_status,
    "spectral_hs": floats.spectral_hs,
    "spectral_zero_infill": floats.spectral_zero_infill,
    "spectrogram_rows": floats.spectrogram_rows,
    "spectral_mean_frequency": floats.spectral_mean_frequency,
    "wind_from_components": floats.wind_from_components,
    "friction_velocity_repair": floats.friction_velocity_repair,
    "wind_stress_inertial": floats.wind_stress_inertial,
    "cell_depth_vectors": floats.cell_depth_vectors,
    "turbulence_profile_long": floats.turbulence_profile_long,
    "integrated_dissipation": floats.integrated_dissipation,
    "velocity_profile_long": floats.velocity_profile_long,
    "float_profile_sections": floats.float_profile_sections,
    "glider_report_parse": gliders.glider_report_parse,
    "shallow_deep_merge": gliders.shallow_deep_merge,
    "interpolated_positions": gliders.interpolated_positions,
    "tail_fix_append": gliders.tail_fix_append,
    "glider_obs_build": gliders.glider_obs_build,
    "time_range_trim": gliders.time_range_trim,
    "glider_latest_positions": gliders.glider_latest_positions,
    "float_burst_waves": waves.float_burst_waves,
    "float_compact_records": waves.float_compact_records,
    "glider_wave_records": waves.glider_wave_records,
    "ice_field_maximum": fields.ice_field_maximum,
    "ice_concentration_points": fields.ice_concentration_points,
    "sst_points": fields.sst_points,
    "longitude_wrap": fields.longitude_wrap,
    "sss_swath_points": fields.sss_swath_points,
    "latest_field_fallback": fields.latest_field_fallback,
    "class_bins": fields.class_bins,
    "granule_link_table": fields.granule_link_table,
    "fleet_catalog_classify": fields.fleet_catalog_classify,
    "ship_position_zoom": fields.ship_position_zoom,
    "satellite_zoom_clip": fields.satellite_zoom_clip,
    "ship_map_fields": fields.ship_map_fields,
    "satellite_matchups": matchups.satellite_matchups,
    "waves_in_ice": matchups.waves_in_ice,
    "ice_edge_daily": matchups.ice_edge_daily,
    "wave_decay_from_edge": matchups.wave_decay_from_edge,
    "position_labels": status.position_labels,
    "map_layers": status.map_layers,
    "campaign_refresh": refresh.campaign_refresh,
    "buoy_ingest_incremental": streams.buoy_ingest_incremental,
    "latest_state_stream": streams.latest_state_stream,
    "glider_poll_windows": streams.glider_poll_windows,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="floeflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the raw tables (<name>.parquet)")
    parser.add_argument("--out", help="folder for written tables and exports")
    parser.add_argument("--save", help="write the job's result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"floeflow-{args.job}").getOrCreate()
    if args.out:
        spark.conf.set("floeflow.output.dir", args.out)
    result = JOBS[args.job](spark, args.folder)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
