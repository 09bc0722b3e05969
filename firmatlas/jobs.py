"""Re-exports all jobs from a single module: ``from firmatlas import jobs``."""

from firmatlas.plans.audits.integrity import duplicate_key_audit, orphan_code_audit
from firmatlas.plans.audits.records import (
    batch_size_advice,
    establishment_validation,
    row_width_profile,
)
from firmatlas.plans.dumps.inventory import (
    dump_completeness,
    dump_file_digests,
    dump_file_inventory,
    expected_dump_files,
)
from firmatlas.plans.dumps.loading import (
    dump_layout_check,
    load_company_files,
    load_dumps,
    load_establishment_files,
    load_lookup_files,
    load_partner_files,
    rejoin_cut_records,
)
from firmatlas.plans.dumps.profiles import dump_field_profile
from firmatlas.plans.dumps.raw_map import raw_dump_to_map
from firmatlas.plans.dumps.regional import regional_dump_extract
from firmatlas.plans.geocoding.cache import (
    address_variant_matching,
    geocache_refresh,
    geocache_retry_failures,
    geocode_fill_from_postal_code,
)
from firmatlas.plans.history.backfill import segment_monthly_backfill
from firmatlas.plans.history.changes import (
    establishment_history,
    partner_changes,
    snapshot_changes,
)
from firmatlas.plans.history.upsert import registry_upsert
from firmatlas.plans.learning.models import learn_closure_risk, learn_segment_from_name
from firmatlas.plans.lists.cleaning import (
    check_list_against_registry,
    list_contacts,
    match_list_by_name,
    merge_list_duplicates,
    resolve_city_names,
)
from firmatlas.plans.lists.enrichment import (
    enrich_list,
    link_list_corporate_partners,
    link_partners_trial,
    list_to_map,
)
from firmatlas.plans.maps.clusters import (
    map_dense_areas,
    map_grid_clusters,
    map_marker_clusters,
    points_in_city_boxes,
)
from firmatlas.plans.maps.documents import (
    cache_to_map,
    map_extent,
    map_popups,
    read_map_documents,
    viewer_documents,
)
from firmatlas.plans.market.activities import activity_pairs, top_activities
from firmatlas.plans.market.estimates import (
    approx_capital_quantiles,
    approx_companies_by_activity,
)
from firmatlas.plans.market.segments import (
    establishment_survival,
    openings_closings,
    segment_concentration,
    segment_partner_profile,
    segment_rollup,
)
from firmatlas.plans.nationwide.records import (
    establishment_addresses,
    establishment_contacts,
    typed_registry_table,
)
from firmatlas.plans.nationwide.stages import (
    active_nationwide,
    geocode_coverage,
    link_partners_all_branches,
    national_segment_map,
    nearest_competitor,
    segment_nationwide,
)
from firmatlas.plans.nationwide.store import store_by_company
from firmatlas.plans.ownership.companies import (
    branch_networks,
    company_groups,
    ownership_chains,
)
from firmatlas.plans.ownership.contacts import shared_contacts
from firmatlas.plans.ownership.people import (
    company_partner_lists,
    partner_identity_resolution,
    partner_portfolios,
)
from firmatlas.plans.stages.enrichment import (
    enrich_with_companies,
    enrichment_index,
    link_partners,
)
from firmatlas.plans.stages.run import (
    registry_to_map,
    resume_run,
    stage_funnel,
    stale_stages,
)
from firmatlas.plans.stages.selection import active_by_city, segment_by_activity
from firmatlas.sources.archives import unpack_archives
from firmatlas.streaming.registry import (
    stream_active_establishments,
    stream_company_upsert,
    stream_partner_links,
)

__all__ = [
    "active_by_city",
    "active_nationwide",
    "activity_pairs",
    "address_variant_matching",
    "approx_capital_quantiles",
    "approx_companies_by_activity",
    "batch_size_advice",
    "branch_networks",
    "cache_to_map",
    "check_list_against_registry",
    "company_groups",
    "company_partner_lists",
    "dump_completeness",
    "dump_field_profile",
    "dump_file_digests",
    "dump_file_inventory",
    "dump_layout_check",
    "duplicate_key_audit",
    "enrich_list",
    "enrich_with_companies",
    "enrichment_index",
    "establishment_addresses",
    "establishment_contacts",
    "establishment_history",
    "establishment_survival",
    "establishment_validation",
    "expected_dump_files",
    "geocache_refresh",
    "geocache_retry_failures",
    "geocode_coverage",
    "geocode_fill_from_postal_code",
    "learn_closure_risk",
    "learn_segment_from_name",
    "link_list_corporate_partners",
    "link_partners",
    "link_partners_all_branches",
    "link_partners_trial",
    "list_contacts",
    "list_to_map",
    "load_company_files",
    "load_dumps",
    "load_establishment_files",
    "load_lookup_files",
    "load_partner_files",
    "map_dense_areas",
    "map_extent",
    "map_grid_clusters",
    "map_marker_clusters",
    "map_popups",
    "match_list_by_name",
    "merge_list_duplicates",
    "national_segment_map",
    "nearest_competitor",
    "openings_closings",
    "orphan_code_audit",
    "ownership_chains",
    "partner_changes",
    "partner_identity_resolution",
    "partner_portfolios",
    "points_in_city_boxes",
    "raw_dump_to_map",
    "read_map_documents",
    "regional_dump_extract",
    "registry_to_map",
    "registry_upsert",
    "rejoin_cut_records",
    "resolve_city_names",
    "resume_run",
    "row_width_profile",
    "segment_by_activity",
    "segment_concentration",
    "segment_monthly_backfill",
    "segment_nationwide",
    "segment_partner_profile",
    "segment_rollup",
    "shared_contacts",
    "snapshot_changes",
    "stage_funnel",
    "stale_stages",
    "store_by_company",
    "stream_active_establishments",
    "stream_company_upsert",
    "stream_partner_links",
    "top_activities",
    "typed_registry_table",
    "unpack_archives",
    "viewer_documents",
]
