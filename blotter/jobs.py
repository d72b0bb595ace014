"""Registry of all jobs that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.estimates.addresses import approx_frequent_addresses
from blotter.estimates.distances import (
    approx_distance_quantiles,
    sampled_station_distance,
)
from blotter.estimates.distinct_points import approx_distinct_points
from blotter.ingest.checked import ingest_lines_checked
from blotter.ingest.convert import convert_csv_to_parquet
from blotter.ingest.export import export_incidents_in_time_order
from blotter.ingest.history import publish_incident_history
from blotter.ingest.inference import infer_csv_schema
from blotter.models.area_forecast import forecast_area_months
from blotter.models.firearm_use import predict_firearm_use
from blotter.models.hot_cells import predict_hot_cells
from blotter.models.zip_codes import predict_zip_from_point
from blotter.patterns.district_types import district_time_profiles
from blotter.patterns.method_sets import frequent_method_sets
from blotter.patterns.series import link_incident_series
from blotter.plans.converted import convert_then_report
from blotter.plans.resumable import run_reports_resumable
from blotter.plans.sql_steps import sql_over_period_files
from blotter.postal.geocodes import (
    nearest_geocode_fallback,
    resolve_geocodes,
    zip_count_bounds,
)
from blotter.postal.incomes import (
    descent_by_income_fifth,
    income_extreme_zips_by_year,
    income_incident_correlation,
    join_loss_by_year,
)
from blotter.postal.profiles import enrich_incidents, zip_year_profile
from blotter.quality.duplicates import probable_duplicate_reports
from blotter.quality.point_repair import repair_incident_points
from blotter.quality.profile import profile_incident_columns
from blotter.quality.refilings import latest_report_versions, reconcile_period_files
from blotter.quality.validation import validate_incidents
from blotter.reports.busiest_months import (
    busiest_months,
    busiest_months_csv,
    busiest_months_sql,
)
from blotter.reports.day_parts import day_parts, day_parts_from_lines
from blotter.reports.descent_by_income import (
    descent_by_income,
    descent_by_income_from_lines,
)
from blotter.reports.station_distance import (
    precinct_distance_all_stations,
    precinct_distance_one_station,
    station_distance,
    station_distance_from_lines,
)
from blotter.revisions.closing_times import time_to_close
from blotter.revisions.merge import merge_incident_revisions
from blotter.revisions.monthly_counts import refresh_monthly_counts
from blotter.revisions.status_history import (
    report_status_history,
    status_counts_by_month,
)
from blotter.siting.balancing import balanced_precincts
from blotter.siting.coverage import greedy_coverage_sites
from blotter.siting.median import precinct_median_sites
from blotter.siting.relocation import station_sites_kmeans
from blotter.spatial.cell_trends import emerging_hot_cells
from blotter.spatial.maps import grid_hot_spots, hot_zones, incident_density_surface
from blotter.spatial.near_repeats import near_repeat_chains, near_repeat_counts
from blotter.spatial.points import (
    incidents_at_firearm_points,
    point_concentration,
    repeat_gaps,
    top_points_per_district,
)
from blotter.stations.catchment import nearest_station_flows, station_radius_counts
from blotter.stations.own_station import (
    incident_station_distances,
    station_distance_by_year,
)
from blotter.streaming.episodes import stream_point_episodes
from blotter.streaming.lines import stream_ingest_lines
from blotter.streaming.reports import (
    stream_busiest_months,
    stream_day_parts,
    stream_sliding_zip_counts,
    stream_station_distance,
)
from blotter.streaming.revisions import stream_apply_revisions, stream_early_revisions
from blotter.trends.area_series import (
    daily_area_spikes,
    monthly_area_trend,
    weekday_hour_matrix,
)
from blotter.trends.cube import incident_cube
from blotter.trends.delays import reporting_delay
from blotter.trends.late_reports import late_report_estimate

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        busiest_months,
        busiest_months_csv,
        busiest_months_sql,
        day_parts,
        day_parts_from_lines,
        descent_by_income,
        descent_by_income_from_lines,
        station_distance,
        station_distance_from_lines,
        precinct_distance_one_station,
        precinct_distance_all_stations,
        run_reports_resumable,
        convert_then_report,
        sql_over_period_files,
        ingest_lines_checked,
        convert_csv_to_parquet,
        export_incidents_in_time_order,
        publish_incident_history,
        infer_csv_schema,
        probable_duplicate_reports,
        repair_incident_points,
        profile_incident_columns,
        latest_report_versions,
        reconcile_period_files,
        validate_incidents,
        merge_incident_revisions,
        refresh_monthly_counts,
        report_status_history,
        status_counts_by_month,
        time_to_close,
        resolve_geocodes,
        zip_count_bounds,
        nearest_geocode_fallback,
        income_extreme_zips_by_year,
        descent_by_income_fifth,
        income_incident_correlation,
        join_loss_by_year,
        enrich_incidents,
        zip_year_profile,
        weekday_hour_matrix,
        monthly_area_trend,
        daily_area_spikes,
        incident_cube,
        reporting_delay,
        late_report_estimate,
        nearest_station_flows,
        station_radius_counts,
        incident_station_distances,
        station_distance_by_year,
        emerging_hot_cells,
        grid_hot_spots,
        incident_density_surface,
        hot_zones,
        near_repeat_counts,
        near_repeat_chains,
        incidents_at_firearm_points,
        top_points_per_district,
        point_concentration,
        repeat_gaps,
        stream_point_episodes,
        stream_ingest_lines,
        stream_busiest_months,
        stream_station_distance,
        stream_day_parts,
        stream_sliding_zip_counts,
        stream_apply_revisions,
        stream_early_revisions,
        approx_frequent_addresses,
        approx_distance_quantiles,
        sampled_station_distance,
        approx_distinct_points,
        balanced_precincts,
        greedy_coverage_sites,
        precinct_median_sites,
        station_sites_kmeans,
        district_time_profiles,
        frequent_method_sets,
        link_incident_series,
        forecast_area_months,
        predict_firearm_use,
        predict_hot_cells,
        predict_zip_from_point,
    )
}
