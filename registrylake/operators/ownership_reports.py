"""Reports that combine ownership with the active-company profile: how much of each state's
companies its largest economic groups hold, and what every individual partner takes part in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrylake.functions import dates
from registrylake.operators.graph import partner_identities


def group_presence(profile: DataFrame, groups: DataFrame) -> DataFrame:
    """``(uf, group_id, companies, state_companies)``: active companies of each economic group
    in each state, beside all active companies there. A blank state is NULL, a state of its own."""
    state = F.trim("uf")
    active = (
        profile.filter("is_empresa_ativa")
        .select("cnpj_basico", F.when(state != "", state).alias("uf"))
        .distinct()
    )
    totals = active.groupBy(F.col("uf").alias("_uf")).agg(F.count(F.lit(1)).alias("state_companies"))
    held = (
        active.join(groups.select("cnpj_basico", "group_id"), "cnpj_basico")
        .groupBy("uf", "group_id")
        .agg(F.count(F.lit(1)).alias("companies"))
    )
    return held.join(totals, F.col("uf").eqNullSafe(F.col("_uf"))).drop("_uf")


def in_rank_order(presence: DataFrame) -> DataFrame:
    """``presence`` dealt into ranges of state, then largest group first, with the range's number
    as ``part``. Store the result before ranking it: a second run may cut the ranges elsewhere."""
    return presence.repartitionByRange("uf", F.desc("companies"), "group_id").withColumn("part", F.spark_partition_id())


def market_concentration(ordered: DataFrame) -> DataFrame:
    """Position and cumulative share of every group in its state, from a stored
    :func:`in_rank_order` table. Groups are ranked within their range and moved up by what
    earlier ranges of the state hold, so no task needs all groups of a large state."""
    before = Window.partitionBy("_uf").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        ordered.groupBy(F.col("uf").alias("_uf"), F.col("part").alias("_part"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("companies").alias("held"))
        .select(
            "_uf", "_part",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_groups"),
            F.coalesce(F.sum("held").over(before), F.lit(0)).alias("_held"),
        )
    )
    within = Window.partitionBy("uf", "part").orderBy(F.desc("companies"), "group_id")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ordered.withColumn("_rank", F.row_number().over(within)).withColumn("_sum", F.sum("companies").over(running))
    return ranked.join(earlier, F.col("uf").eqNullSafe(F.col("_uf")) & (F.col("part") == F.col("_part"))).select(
        "uf", "group_id", "companies", "state_companies",
        (F.col("companies") / F.col("state_companies")).alias("share"),
        (F.col("_groups") + F.col("_rank")).cast("bigint").alias("position"),
        ((F.col("_held") + F.col("_sum")) / F.col("state_companies")).alias("cumulative_share"),
    )


def partner_portfolios(socio: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per individual partner: companies, how many of them are active, their keys in
    text order and the earliest valid entry date."""
    active = profile.filter("is_empresa_ativa").select("cnpj_basico").distinct().withColumn("_active", F.lit(1))
    stakes = partner_identities(socio, F.min(dates.parse_date("data_entrada_sociedade")).alias("entry"))
    return (
        stakes.join(active, "cnpj_basico", "left")
        .groupBy(F.col("identity.nome").alias("nome_socio"), F.col("identity.doc").alias("cnpj_cpf_socio"))
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.count("_active").alias("active_companies"),
            F.sort_array(F.collect_list("cnpj_basico")).alias("company_keys"),
            F.min("entry").alias("first_entry"),
        )
    )
