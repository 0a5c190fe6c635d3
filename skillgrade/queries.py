"""Registry of all queries, grouped by topic. Each takes a SparkSession and a data folder, and returns a DataFrame."""

from skillgrade.models.comments import comment_level_model
from skillgrade.models.missing_ratings import predict_missing_ratings
from skillgrade.models.outliers import unusual_assessments
from skillgrade.models.people import predict_level_rise, skill_profile_clusters
from skillgrade.models.rater_bias import rater_bias_adjustment
from skillgrade.models.strengths import approx_similar_people, capability_associations
from skillgrade.plans.catalog_update import catalog_version_merge, warehouse_rescore
from skillgrade.plans.consolidation import workbook_consolidation
from skillgrade.plans.current_levels import current_level_upsert
from skillgrade.plans.dimension_repair import warehouse_dimension_repair
from skillgrade.plans.dispatch import warehouse_dispatch
from skillgrade.plans.erasure import warehouse_erase_people
from skillgrade.plans.loader import (
    warehouse_backfill,
    warehouse_delete_period,
    warehouse_load,
)
from skillgrade.plans.output_names import workbook_output_names
from skillgrade.plans.rating_forms import workbook_rating_forms
from skillgrade.plans.recovery_drills import (
    warehouse_load_restart,
    workbook_batch_restart,
)
from skillgrade.plans.result_workbooks import workbook_export
from skillgrade.plans.retention import warehouse_retention
from skillgrade.plans.sql_access import warehouse_sql_report
from skillgrade.plans.workbook_batch import workbook_batch, workbook_batch_rerun
from skillgrade.plans.workbook_staging import workbooks_to_warehouse
from skillgrade.quality.catalogs import catalog_audit, sheet_match_audit
from skillgrade.quality.collations import warehouse_collation
from skillgrade.quality.drift import load_drift
from skillgrade.quality.raters import careless_raters, reciprocal_ratings
from skillgrade.quality.ratings import (
    missing_required_ratings,
    rating_quarantine,
    repeated_ratings,
    unmatched_names,
)
from skillgrade.quality.reloads import reload_changes, reload_level_impact
from skillgrade.reports.comments import comment_terms
from skillgrade.reports.development import (
    feedback_matrix,
    mentor_matching,
    next_level_gap,
    role_fit,
)
from skillgrade.reports.levels import (
    audit_sample,
    level_distribution,
    overall_bottleneck,
    person_levels,
)
from skillgrade.reports.network import calibration_groups, lead_chain_rollup
from skillgrade.reports.progress import (
    level_history,
    level_transitions,
    time_to_competent,
)
from skillgrade.reports.raters import rater_agreement, rater_leniency
from skillgrade.reports.scenarios import (
    catalog_as_of_rescore,
    profile_comparison,
    rater_pooling_effect,
    threshold_what_if,
)
from skillgrade.reports.sketches import (
    approx_heavy_ids,
    approx_people_covered,
    approx_score_quantiles,
)
from skillgrade.reports.skills import capability_gaps, team_coverage_risk, top_experts
from skillgrade.scoring.catalog import current_catalog, role_requirements
from skillgrade.scoring.staging import warehouse_load_validation
from skillgrade.scoring.warehouse import (
    behaviour_counters,
    behaviour_fact,
    capability_counters,
    capability_fact,
    domain_level_warehouse,
    overall_level_warehouse,
)
from skillgrade.scoring.workbook import (
    behaviour_sheet,
    domain_level_workbook,
    overall_level_workbook,
    workbook_counters,
)
from skillgrade.sources.rating_workbooks import (
    workbook_read_catalog,
    workbook_read_ratings,
    workbook_validation,
)
from skillgrade.streaming.inbox import stream_workbook_inbox
from skillgrade.streaming.levels import stream_domain_level, stream_overall_level
from skillgrade.streaming.loads import stream_warehouse_loads
from skillgrade.streaming.progress import stream_campaign_progress

TOPICS = {
    "Scoring": (
        warehouse_load_validation,
        current_catalog,
        role_requirements,
        capability_fact,
        capability_counters,
        domain_level_warehouse,
        behaviour_fact,
        behaviour_counters,
        overall_level_warehouse,
        domain_level_workbook,
        behaviour_sheet,
        overall_level_workbook,
        workbook_counters,
    ),
    "Reading workbooks": (
        workbook_validation,
        workbook_read_ratings,
        workbook_read_catalog,
    ),
    "Batch jobs, run on scratch copies": (
        warehouse_load,
        warehouse_dispatch,
        warehouse_backfill,
        warehouse_load_restart,
        warehouse_delete_period,
        warehouse_rescore,
        workbook_batch,
        workbook_batch_rerun,
        workbook_batch_restart,
        workbook_export,
        workbook_output_names,
        workbooks_to_warehouse,
        catalog_version_merge,
        current_level_upsert,
        warehouse_dimension_repair,
        warehouse_erase_people,
        warehouse_sql_report,
        workbook_rating_forms,
        warehouse_retention,
        workbook_consolidation,
    ),
    "Data quality": (
        rating_quarantine,
        unmatched_names,
        repeated_ratings,
        missing_required_ratings,
        reload_changes,
        reload_level_impact,
        load_drift,
        catalog_audit,
        sheet_match_audit,
        warehouse_collation,
        careless_raters,
        reciprocal_ratings,
    ),
    "Reports": (
        person_levels,
        level_distribution,
        level_transitions,
        level_history,
        time_to_competent,
        next_level_gap,
        overall_bottleneck,
        profile_comparison,
        catalog_as_of_rescore,
        threshold_what_if,
        role_fit,
        capability_gaps,
        feedback_matrix,
        top_experts,
        team_coverage_risk,
        mentor_matching,
        rater_pooling_effect,
        rater_leniency,
        rater_agreement,
        comment_terms,
        audit_sample,
        calibration_groups,
        lead_chain_rollup,
        approx_people_covered,
        approx_score_quantiles,
        approx_heavy_ids,
    ),
    "Models": (
        rater_bias_adjustment,
        approx_similar_people,
        predict_missing_ratings,
        predict_level_rise,
        skill_profile_clusters,
        comment_level_model,
        capability_associations,
        unusual_assessments,
    ),
    "Streaming jobs, replayed on scratch copies": (
        stream_warehouse_loads,
        stream_workbook_inbox,
        stream_domain_level,
        stream_overall_level,
        stream_campaign_progress,
    ),
}

QUERIES = {query.__name__: query for queries in TOPICS.values() for query in queries}
