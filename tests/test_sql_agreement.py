"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from mentionmill.queries import audits, loads, marts, stage, tagging, trends
from tests.support import assert_matches_sql

QUERIES = {
    loads.warehouse_setup: loads.TABLE_SIZES_SQL,
    loads.entity_load: loads.NEW_ENTITIES_SQL,
    loads.news_load: loads.NEW_NEWS_SQL,
    loads.link_load: loads.NEW_LINKS_SQL,
    loads.entity_merge: loads.MERGED_LINKS_SQL,
    marts.daily_mentions_build: marts.DAILY_MENTIONS_SQL,
    marts.mention_stats_build: marts.STATISTICS_SQL,
    marts.mentions_report: marts.MENTIONS_REPORT_SQL,
    marts.mention_stats_report: marts.STATISTICS_REPORT_SQL,
    marts.mention_drilldown: marts.TRACED_MENTIONS_SQL,
    marts.rank_movers: marts.RANK_CHANGES_SQL,
    marts.late_rule_impact: marts.RULE_IMPACT_SQL,
    marts.stage_to_marts: marts.DAILY_MENTIONS_AFTER_LOAD_SQL,
    stage.stage_dedupe: stage.LATEST_STAGE_ROWS_SQL,
    stage.synonym_resolve: stage.RESOLVED_NAMES_SQL,
    stage.local_day_counts: stage.LOCAL_DAY_COUNTS_SQL,
    stage.stage_validation: stage.STAGE_VIOLATIONS_SQL,
    stage.lost_synonym_mentions: stage.UNRESOLVED_SYNONYMS_SQL,
    stage.stage_outcomes: stage.LOAD_OUTCOMES_SQL,
    audits.constraint_audit: audits.CONSTRAINT_VIOLATIONS_SQL,
    audits.orphan_rows: audits.ORPHANS_SQL,
    audits.duplicate_news_uids: audits.DUPLICATE_NEWS_SQL,
    audits.uncounted_mentions: audits.MISSED_LINKS_SQL,
    audits.synonym_rule_audit: audits.SYNONYM_AUDIT_SQL,
    audits.exception_hits: audits.EXCEPTION_EFFECTS_SQL,
    audits.synonym_chains: audits.SYNONYM_CHAINS_SQL,
    audits.entity_type_conflicts: audits.TYPE_CONFLICTS_SQL,
    tagging.gazetteer_gaps: tagging.UNLISTED_FORMS_SQL,
    tagging.tag_gazetteer: tagging.GAZETTEER_MATCHES_SQL,
    tagging.tagger_evaluation: tagging.GAZETTEER_SCORES_SQL,
    trends.top_entities: trends.MONTHLY_TOP_SQL,
    trends.trending_entities: trends.TRENDING_DAYS_SQL,
    trends.entity_profiles: trends.ENTITY_PROFILES_SQL,
    trends.entity_timelines: trends.ENTITY_TIMELINES_SQL,
    trends.mention_streaks: trends.STREAKS_SQL,
    trends.mention_totals: trends.SUBTOTALS_SQL,
    trends.share_of_voice: trends.SHARE_OF_VOICE_SQL,
    trends.source_similarity: trends.SOURCE_SIMILARITY_SQL,
    trends.first_to_mention: trends.FIRST_MENTIONS_SQL,
}


def name(query):
    return query.__name__


@pytest.mark.parametrize("query", QUERIES, ids=name)
def test_query_matches_reference_sql(spark, export, query):
    assert_matches_sql(query(spark, export), export, QUERIES[query])


@pytest.mark.parametrize(
    "query",
    [
        loads.link_load,
        marts.rank_movers,
        stage.stage_outcomes,
        tagging.tag_gazetteer,
        trends.top_entities,
    ],
    ids=name,
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward_export, without_broadcasts, query
):
    assert_matches_sql(query(spark, awkward_export), awkward_export, QUERIES[query])
