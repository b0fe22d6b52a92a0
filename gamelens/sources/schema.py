"""Declared schemas of the event log.  Nothing is ever inferred.

* ``FLAT_SCHEMA``   -- the flat 20-column Parquet log the game writes (plus the
  ``run_id`` label of the stored log).
* ``WIRE_SCHEMA``   -- one nested JSON Lines event.  Every scalar leaf is read as
  text so that numbers sent as strings survive; ``event_properties`` is kept as
  raw JSON text.
* ``CANONICAL_COLUMNS`` -- the stored events table.
* ``PAYLOADS``      -- the payload of each of the 36 event types, as DDL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 documented event types, in taxonomy order.
EVENT_NAMES = (
    "session_start", "session_end", "economy_source", "economy_sink",
    "stage_start", "stage_complete", "stage_fail", "idle_reward_claim",
    "player_levelup", "gacha_banner_view", "gacha_summon", "hero_levelup",
    "hero_ascend", "hero_team_change", "shop_view", "iap_initiated",
    "iap_purchase", "iap_failed", "ad_opportunity", "ad_started",
    "ad_completed", "ad_skipped", "arena_battle_start", "arena_battle_end",
    "guild_join", "guild_leave", "guild_boss_attack", "quest_complete",
    "daily_login", "event_start", "event_progress", "event_complete",
    "player_state_snapshot", "tutorial_step", "tutorial_complete", "error",
)

DEVICE_FIELDS = ("device_id", "platform", "os_version", "app_version",
                 "device_model", "country", "language")
USER_FIELDS = ("player_level", "vip_level", "total_spent_usd",
               "days_since_install", "cohort_date", "current_chapter")
INT_USER_FIELDS = ("player_level", "vip_level", "days_since_install", "current_chapter")

FLAT_COLUMNS = (
    "event_id", "event_name", "event_timestamp", "user_id", "session_id",
    "device_id", "platform", "os_version", "app_version", "device_model",
    "country", "language", "player_level", "vip_level", "total_spent_usd",
    "days_since_install", "cohort_date", "current_chapter", "ab_tests",
    "event_properties",
)

FLAT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ("event_id", "event_name")]
    + [T.StructField("event_timestamp", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ("user_id", "session_id") + DEVICE_FIELDS]
    + [T.StructField("player_level", T.IntegerType()),
       T.StructField("vip_level", T.IntegerType()),
       T.StructField("total_spent_usd", T.FloatType()),
       T.StructField("days_since_install", T.IntegerType()),
       T.StructField("cohort_date", T.StringType()),
       T.StructField("current_chapter", T.IntegerType()),
       T.StructField("ab_tests", T.StringType()),
       T.StructField("event_properties", T.StringType())]
)

WIRE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device", T.StructType([T.StructField(c, T.StringType()) for c in DEVICE_FIELDS])),
    T.StructField("user_properties", T.StructType([T.StructField(c, T.StringType()) for c in USER_FIELDS])),
    T.StructField("ab_tests", T.MapType(T.StringType(), T.StringType())),
    T.StructField("event_properties", T.StringType()),
])

CANONICAL_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
] + [T.StructField(c, T.StringType()) for c in DEVICE_FIELDS] + [
    T.StructField("player_level", T.IntegerType()),
    T.StructField("vip_level", T.IntegerType()),
    T.StructField("total_spent_usd", T.DecimalType(18, 2)),
    T.StructField("days_since_install", T.IntegerType()),
    T.StructField("cohort_date", T.DateType()),
    T.StructField("current_chapter", T.IntegerType()),
    T.StructField("ab_tests", T.MapType(T.StringType(), T.StringType())),
    T.StructField("event_properties", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_month", T.IntegerType()),
])
CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL_SCHEMA.fields)
# Stored beside the canonical columns: whether cohort date and age were given, or are defaults.
COHORT_KNOWN = "cohort_known"

# Sort order inside stored partitions: run, event name, user, time.  Parquet
# min/max statistics then skip row groups for name and user filters.
STORE_SORT = ("run_id", "event_name", "user_id", "event_timestamp")
STORE_PARTITIONS = ("run_id", "event_month")

# Payload of every event type (field names and types as the game logs them).
PAYLOADS = {
    "session_start": "session_number bigint, is_first_session boolean, time_since_last_session_sec bigint, install_source string",
    "session_end": "session_duration_sec bigint, events_count bigint, stages_played bigint, gems_spent bigint, gold_spent bigint",
    "economy_source": "currency string, amount bigint, balance_after bigint, source string, source_id string",
    "economy_sink": "currency string, amount bigint, balance_after bigint, sink string, sink_id string",
    "stage_start": "chapter bigint, stage bigint, stage_id string, attempt_number bigint, team_power bigint, team_size bigint, hero_ids array<string>",
    "stage_complete": "chapter bigint, stage bigint, stage_id string, duration_sec bigint, stars bigint, is_first_clear boolean, gold_reward bigint, exp_reward bigint, loot_items array<struct<item_id: string, item_type: string>>",
    "stage_fail": "chapter bigint, stage bigint, stage_id string, duration_sec bigint, fail_reason string, team_power bigint, required_power bigint",
    "idle_reward_claim": "idle_duration_sec bigint, gold_earned bigint, exp_earned bigint, max_stage_id string",
    "player_levelup": "old_level bigint, new_level bigint, unlocked_features array<string>",
    "gacha_banner_view": "banner_id string, banner_type string, featured_hero_id string, player_gems bigint, player_tickets bigint, can_afford_single boolean, can_afford_multi boolean",
    "gacha_summon": "banner_id string, banner_type string, summon_type string, summon_index bigint, summon_cost_currency string, summon_cost_amount bigint, hero_id string, hero_name string, hero_rarity string, hero_class string, is_new boolean, is_duplicate boolean, is_featured boolean, pity_counter_before bigint, pity_counter_after bigint, pity_triggered boolean",
    "hero_levelup": "hero_id string, hero_name string, hero_rarity string, old_level bigint, new_level bigint, gold_spent bigint, power_before bigint, power_after bigint",
    "hero_ascend": "hero_id string, hero_name string, hero_rarity string, old_stars bigint, new_stars bigint, duplicates_used bigint, power_before bigint, power_after bigint",
    "hero_team_change": "old_team array<string>, new_team array<string>, team_power_before bigint, team_power_after bigint, change_reason string",
    "shop_view": "shop_tab string, player_gems bigint",
    "iap_initiated": "product_id string, product_name string, price_usd double",
    "iap_purchase": "product_id string, product_name string, price_usd double, gems_received bigint, items_received array<struct<item_id: string, amount: bigint>>, is_first_purchase boolean, purchase_number bigint, transaction_id string, vip_points_earned bigint",
    "iap_failed": "product_id string, price_usd double, fail_reason string",
    "ad_opportunity": "placement string, ads_watched_today bigint, ads_available bigint",
    "ad_started": "placement string, ad_network string",
    "ad_completed": "placement string, ad_network string, reward_currency string, reward_amount bigint, watch_duration_sec bigint",
    "ad_skipped": "placement string, ad_network string, skip_after_sec bigint, skip_reason string",
    "arena_battle_start": "opponent_user_id string, opponent_power bigint, opponent_rank bigint, player_power bigint, player_rank bigint, attempt_number bigint, is_paid_attempt boolean",
    "arena_battle_end": "opponent_user_id string, result string, duration_sec bigint, rank_before bigint, rank_after bigint, rating_change bigint, reward_currency string, reward_amount bigint",
    "guild_join": "guild_id string, guild_name string, guild_member_count bigint, join_method string",
    "guild_leave": "guild_id string, guild_name string, reason string, days_in_guild bigint",
    "guild_boss_attack": "guild_id string, boss_id string, boss_level bigint, damage_dealt bigint, team_power bigint, attempt_number bigint, boss_hp_remaining_pct double",
    "quest_complete": "quest_id string, quest_type string, quest_name string, reward_currency string, reward_amount bigint, time_to_complete_sec bigint",
    "daily_login": "login_streak bigint, reward_day bigint, reward_currency string, reward_amount bigint, is_streak_bonus boolean",
    "event_start": "event_id string, event_type string, event_name string, event_start_date string, event_end_date string, days_remaining bigint",
    "event_progress": "event_id string, event_type string, milestone_reached bigint, milestone_target bigint, progress_value bigint, reward_claimed boolean, reward_currency string, reward_amount bigint",
    "event_complete": "event_id string, event_type string, total_progress bigint, milestones_completed bigint, total_rewards_currency string, total_rewards_amount bigint",
    "player_state_snapshot": "snapshot_date string, player_level bigint, vip_level bigint, total_spent_usd double, gold_balance bigint, gems_balance bigint, energy_balance bigint, summon_tickets_balance bigint, heroes_count bigint, heroes_by_rarity map<string, bigint>, max_hero_level bigint, max_hero_stars bigint, team_power bigint, max_chapter bigint, max_stage bigint, total_stages_cleared bigint, arena_rank bigint, arena_rating bigint, guild_id string, total_sessions bigint, total_playtime_sec bigint, total_gacha_pulls bigint, pity_counter bigint, last_active_date string",
    "tutorial_step": "step_id string, step_number bigint, step_name string, duration_sec bigint, is_skipped boolean",
    "tutorial_complete": "total_duration_sec bigint, steps_completed bigint, steps_skipped bigint",
    "error": "error_type string, error_code bigint, error_message string, error_context string",
}

# Enumerations checked by the validator.
PLATFORMS = ("ios", "android")


def payload_schema(event_name: str) -> T.StructType:
    """The payload struct of one event type."""
    return T.StructType.fromDDL(PAYLOADS[event_name])
