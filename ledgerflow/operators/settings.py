"""Per-client settings: vertical, enabled metrics and detectors, category map, loan products.

Settings are resolved inside each client's own row with array and map functions, so the
result costs no shuffle however many clients there are. Overrides arrive as JSON text in
``client_profiles.config_overrides``; text that is not a JSON object means no override.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import policy

OVERRIDES_SCHEMA = T.StructType([
    T.StructField("metrics", T.StructType([T.StructField("enabled", T.ArrayType(T.StringType()))])),
    T.StructField("detectors", T.StructType([T.StructField("enabled", T.ArrayType(T.StringType()))])),
    T.StructField("ledger_classification", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _with_override(inherited: Column, override: Column) -> Column:
    """An override list replaces the inherited one; ``$inherit`` inside it splices the inherited list in front."""
    return (F.when(override.isNull(), inherited)
            .when(F.array_contains(override, policy.INHERIT),
                  F.concat(inherited, F.array_remove(override, policy.INHERIT)))
            .otherwise(override))


def _vertical_metrics(vertical: Column) -> Column:
    expr = None
    for name, codes in policy.VERTICAL_METRICS.items():
        expr = (F.when(vertical == name, _str_array(codes)) if expr is None
                else expr.when(vertical == name, _str_array(codes)))
    return expr


def _entry_maker(pos: int, category: str):
    def entry(name: Column) -> Column:
        return F.struct(F.lower(name).alias("k"), F.lit(pos).alias("pos"), F.lit(category).alias("v"))
    return entry


def _category_entries(vertical: Column, overrides: Column) -> Column:
    """(lower-cased name, category position, category) for every name the client maps."""
    pieces = []
    for pos, (category, names) in enumerate(policy.BASE_CATEGORY_GROUPS):
        inherited = _str_array(names)
        if category == "direct_expense":
            inherited = F.when(vertical == "manufacturing",
                               _str_array(names + policy.MANUFACTURING_DIRECT_EXPENSES)).otherwise(inherited)
        override = overrides["ledger_classification"][category]
        chosen = F.filter(_with_override(inherited, override),
                          lambda n: n.isNotNull() & (n != policy.INHERIT))
        pieces.append(F.transform(chosen, _entry_maker(pos, category)))
    return F.concat(*pieces)


def _last_category_wins(entries: Column) -> Column:
    """Map from name to category where a name listed under several categories takes the last one.

    ``entries`` must be sorted by name then position, so the winner of a name is its last entry.
    """
    n = F.size(entries)
    winners = F.filter(entries, lambda e, i: (i == n - 1) | (F.get(entries, i + 1)["k"] != e["k"]))
    return F.map_from_entries(F.transform(winners, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))


def resolve_settings(profiles: DataFrame) -> DataFrame:
    """One row per profile with the resolved lists and the ledger category map.

    ``known`` is true only for an exact, case-sensitive known vertical; other clients keep
    a row so that they can be reported as failed, but all their lists are null. Each step
    is its own projection so that no large expression is repeated inside another.
    """
    overrides = F.when(F.expr("try_parse_json(config_overrides)").isNotNull(),
                       F.from_json("config_overrides", OVERRIDES_SCHEMA))
    vertical = F.col("vertical")
    known = vertical.isNotNull() & vertical.isin(*policy.KNOWN_VERTICALS)
    staged = (profiles
              .where(F.col("client_id").isNotNull())
              .select("client_id", "vertical", known.alias("known"), overrides.alias("_ov"))
              .withColumn("_entries", F.array_sort(_category_entries(vertical, F.col("_ov")))))
    return staged.select(
        "client_id", "vertical", "known",
        F.when(F.col("known"), _with_override(_vertical_metrics(vertical),
                                              F.col("_ov.metrics.enabled"))).alias("metrics_enabled"),
        F.when(F.col("known"), _with_override(_str_array(policy.DETECTORS),
                                              F.col("_ov.detectors.enabled"))).alias("detectors_enabled"),
        F.when(F.col("known"), _last_category_wins(F.col("_entries"))).alias("category_map"),
    )


def client_settings(profiles: DataFrame) -> DataFrame:
    """Vertical, known flag and the enabled metric and detector lists of every profile."""
    return resolve_settings(profiles).select(
        "client_id", "vertical", "known", "metrics_enabled", "detectors_enabled")


def enabled_metric_codes(settings: DataFrame) -> Column:
    """Distinct known metric codes a client runs, in list order."""
    return F.array_distinct(F.filter(F.col("metrics_enabled"), lambda c: c.isin(*policy.ALL_METRICS)))


def enabled_detector_codes(settings: DataFrame) -> Column:
    return F.array_distinct(F.filter(F.col("detectors_enabled"), lambda c: c.isin(*policy.DETECTORS)))


def enabled_codes(settings: DataFrame) -> DataFrame:
    """One row per known client, kind and code it actually runs; unknown codes are dropped."""
    known = settings.where(F.col("known"))
    metrics = known.select("client_id", F.lit("metric").alias("kind"),
                           F.explode(enabled_metric_codes(known)).alias("code"))
    detectors = known.select("client_id", F.lit("detector").alias("kind"),
                             F.explode(enabled_detector_codes(known)).alias("code"))
    return metrics.unionByName(detectors)


def _detector_param_map() -> Column:
    items = []
    for code, (warning, critical, cooldown, lookback) in policy.DETECTOR_PARAMS.items():
        items += [F.lit(code), F.struct(
            F.lit(warning).cast("double").alias("warning"),
            F.lit(critical).cast("double").alias("critical"),
            F.lit(cooldown).cast("int").alias("cooldown_days"),
            F.lit(lookback).cast("int").alias("lookback_months"))]
    return F.create_map(*items)


def detector_params(settings: DataFrame) -> DataFrame:
    """Effective thresholds and cooldown of every enabled detector of every known client.

    The shipped values apply to every client: overrides of detector parameters in a
    profile are accepted but have no effect.
    """
    known = settings.where(F.col("known"))
    rows = known.select("client_id", F.explode(enabled_detector_codes(known)).alias("detector_code"))
    params = _detector_param_map()[F.col("detector_code")]
    return rows.select("client_id", "detector_code", params["warning"].alias("warning"),
                       params["critical"].alias("critical"), params["cooldown_days"].alias("cooldown_days"),
                       params["lookback_months"].alias("lookback_months"))


def _product_struct(name, rules, basis, min_amount, max_amount) -> Column:
    rule_structs = [F.struct(
        F.lit(pos + 1).cast("int").alias("position"),
        F.lit(code).alias("rule_code"),
        F.lit(Decimal(weight)).cast("decimal(4,2)").alias("weight"),
        F.lit(limit).cast("double").alias("limit_value"))
        for pos, (code, limit, weight) in enumerate(rules)]
    return F.struct(
        F.lit(name).alias("product"),
        F.array(*rule_structs).alias("rules"),
        F.lit(basis).cast("string").alias("basis"),
        F.lit(min_amount).cast("long").alias("min_amount_paise"),
        F.lit(max_amount).cast("long").alias("max_amount_paise"))


def products_column(vertical: Column) -> Column:
    """Loan products of a vertical as an array of structs with their ordered rules."""
    base = [_product_struct(*p) for p in policy.BASE_LOAN_PRODUCTS]
    extra = [_product_struct(*p) for p in policy.MANUFACTURING_LOAN_PRODUCTS]
    return F.when(vertical == "manufacturing", F.array(*(base + extra))).otherwise(F.array(*base))


def client_products(settings: DataFrame) -> DataFrame:
    """One row per known client, loan product and rule; client overrides do not apply."""
    known = settings.where(F.col("known"))
    products = known.select("client_id", F.explode(products_column(F.col("vertical"))).alias("p"))
    rules = products.select("client_id", "p.product", "p.basis", "p.min_amount_paise", "p.max_amount_paise",
                            F.explode("p.rules").alias("r"))
    return rules.select("client_id", "product", F.col("r.position").alias("position"),
                        F.col("r.rule_code").alias("rule_code"), F.col("r.weight").alias("weight"),
                        F.col("r.limit_value").alias("limit_value"), "basis",
                        "min_amount_paise", "max_amount_paise")


def category_lookup(settings: DataFrame) -> DataFrame:
    """One row per known client and lower-cased group name with its standard category."""
    known = settings.where(F.col("known"))
    return known.select("client_id", F.explode("category_map").alias("group_lower", "category"))
