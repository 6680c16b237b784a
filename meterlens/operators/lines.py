"""Phone lines, accounts and the line register.

Operators relating bill items to accounts and to the line register
(wireless number, activation time, device model) and its change feed. Key
lookups first reduce the bill items to distinct (line, account) or
(line, cycle, bill) pairs, so a line with a very large share of all items is
a handful of rows by the time it reaches a join or a per-line aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import cycle_date, normalise_spaces
from meterlens.operators.joins import groups_without


def line_models(attributes: DataFrame) -> DataFrame:
    """One model per wireless number: the row with the latest created_at, ties to the greatest model.

    A null model counts as the lowest value.
    """
    latest = attributes.groupBy("wireless_number").agg(F.max(F.struct("created_at", "model")).alias("r"))
    return latest.select(F.col("wireless_number").alias("line_number"), F.col("r.model").alias("model"))


def line_main_value(usage: DataFrame, item: str, column: str, alias: str) -> DataFrame:
    """Each line's main value of ``column``: the one on most of its items of ``item``.

    Ties go to the least value; null values are ignored. Items are counted
    per (line, value) first, so a line with very many items is a handful of
    rows before the per-line choice.
    """
    counts = (
        usage.where((F.col("rd_item_description") == item) & F.col(column).isNotNull())
        .groupBy(F.col("rd_wireless_number").alias("line_number"), F.col(column).alias(alias))
        .agg(F.count(F.lit(1)).alias("items"))
    )
    order = F.struct((-F.col("items")).alias("n"), F.col(alias))
    return counts.groupBy("line_number").agg(F.min_by(alias, order).alias(alias))


def line_main_accounts(usage: DataFrame, item: str) -> DataFrame:
    """Each line's main account: the account number with most of its items of ``item``."""
    return line_main_value(usage, item, "rd_account_number", "account_number")


def lines_without_attributes(usage: DataFrame, attributes: DataFrame) -> DataFrame:
    """Billed line numbers (exact text) that the register does not list."""
    pairs = (
        usage.where(F.col("rd_wireless_number").isNotNull())
        .groupBy(F.col("rd_wireless_number").alias("line_number"), F.col("rd_account_number").alias("account"))
        .agg(F.count(F.lit(1)).alias("items"))
    )
    billed = pairs.groupBy("line_number").agg(F.sum("items").alias("items"), F.count("account").alias("accounts"))
    return groups_without(billed, attributes.select("wireless_number").distinct(), "line_number")


def attributes_without_usage(attributes: DataFrame, usage: DataFrame) -> DataFrame:
    """Registered numbers that appear on no bill item, with their row count and first activation."""
    billed = usage.where(F.col("rd_wireless_number").isNotNull()).select(
        F.col("rd_wireless_number").alias("wireless_number")
    ).distinct()
    per_number = attributes.where(F.col("wireless_number").isNotNull()).groupBy("wireless_number").agg(
        F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("created_at")
    )
    return per_number.join(billed, "wireless_number", "left_anti")


def line_accounts(usage: DataFrame) -> DataFrame:
    """Distinct (line_number, account_number) pairs with both present."""
    return (
        usage.where(F.col("rd_wireless_number").isNotNull() & F.col("rd_account_number").isNotNull())
        .select(F.col("rd_wireless_number").alias("line_number"), F.col("rd_account_number").alias("account_number"))
        .distinct()
    )


def account_transfers(usage: DataFrame) -> DataFrame:
    """Lines billed under two or more accounts, with the sorted account numbers."""
    return (
        line_accounts(usage)
        .groupBy("line_number")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sort_array(F.collect_list("account_number")).alias("account_numbers"),
        )
        .where(F.col("accounts") > 1)
    )


def account_components(usage: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Connected groups of accounts linked by shared phone lines.

    Min-label propagation over the bipartite account-line graph: every
    account starts labelled with itself; each round a line takes the least
    label of its accounts and each account the least label of its lines,
    then every account jumps to its label's label (labels are accounts of
    the same group, never greater), which halves label chains. Rounds stop
    when no label changes. Each round is grouped aggregates and joins over
    the distinct (line, account) edges only, never pairs of accounts, so a
    line shared by very many accounts costs one row per account; labels are
    checkpointed so the plan does not grow with the rounds.
    """
    edges = line_accounts(usage).persist()
    accounts = usage.where(F.col("rd_account_number").isNotNull()).select(
        F.col("rd_account_number").alias("account_number")
    ).distinct()
    labels = accounts.select("account_number", F.col("account_number").alias("label")).checkpoint()
    for _ in range(max_rounds):
        line_labels = edges.join(labels, "account_number").groupBy("line_number").agg(
            F.min("label").alias("line_label")
        )
        offered = edges.join(line_labels, "line_number").groupBy("account_number").agg(
            F.min("line_label").alias("offered")
        )
        stepped = labels.join(offered, "account_number", "left").select(
            "account_number",
            F.col("label").alias("before"),
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
        )
        pointers = stepped.select(F.col("account_number").alias("label"), F.col("label").alias("jump"))
        updated = stepped.join(pointers, "label", "left").select(
            "account_number",
            F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label"),
            "before",
        )
        updated = updated.withColumn("changed", F.col("label") < F.col("before")).checkpoint()
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("account_number", "label")
        if not changed:
            break
    else:
        raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "account_number", F.col("label").alias("component"), "component_size"
    )


def import_lag(imports: DataFrame, usage: DataFrame) -> DataFrame:
    """Days from each import's earliest dated cycle to the date it was imported.

    Items are reduced to the least cycle date per bill before the join, so
    a bill with very many items is one row by then.
    """
    imported = (
        imports.where(F.col("id").isNotNull())
        .groupBy(F.lower("id").alias("id"))
        .agg(F.min("target_timestamp").alias("imported_at"))
        .where(F.col("imported_at").isNotNull())
    )
    cycles = (
        usage.where(F.col("general_id").isNotNull())
        .select(F.lower("general_id").alias("id"), cycle_date("rd_bill_cycle_date").alias("d"))
        .groupBy("id")
        .agg(F.min("d").alias("cycle_date"))
        .where(F.col("cycle_date").isNotNull())
    )
    return imported.join(cycles, "id").select(
        "id",
        "cycle_date",
        "imported_at",
        F.datediff(F.to_date("imported_at"), F.col("cycle_date")).cast("int").alias("lag_days"),
    )


def _winning_updates(updates: DataFrame) -> DataFrame:
    """One update per (number, updated_at): delete before upsert, then greatest model, then greatest created_at."""
    ranked = updates.select(
        "wireless_number",
        "updated_at",
        F.struct(
            (F.col("op") == "delete").alias("is_delete"),
            F.col("model").alias("model"),
            F.col("created_at").alias("created_at"),
        ).alias("u"),
    )
    best = ranked.groupBy("wireless_number", "updated_at").agg(F.max("u").alias("u"))
    return best.select("wireless_number", "updated_at", "u.is_delete", "u.model", "u.created_at")


def register_state(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a change feed to the line register, keeping deleted numbers as tombstones.

    ``register`` holds wireless_number, created_at, model and optionally
    updated_at (the time of the update a row came from) and deleted (a
    tombstone left by a delete). For each number the update with the greatest
    updated_at decides, whatever the arrival order: an upsert sets created_at
    and model (inserting new numbers), a delete leaves a tombstone. Numbers
    without updates keep their register row (the latest created_at, ties to
    the greatest model). Because the result carries updated_at and
    tombstones, merging it with the same feed, or with a feed split into any
    batches, gives the same state. One grouped aggregate over the union of
    register and feed does the whole merge.
    """
    if "updated_at" not in register.columns:
        register = register.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    deleted = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in register.columns else F.lit(False)
    from_register = register.select(
        "wireless_number",
        F.struct(
            F.col("updated_at").isNotNull().alias("has_update"),
            F.col("updated_at").alias("updated_at"),
            deleted.alias("is_delete"),
            F.when(F.col("updated_at").isNotNull(), F.col("model")).alias("u_model"),
            F.when(F.col("updated_at").isNotNull(), F.col("created_at")).alias("u_created"),
            F.when(F.col("updated_at").isNull(), F.col("created_at")).alias("b_created"),
            F.when(F.col("updated_at").isNull(), F.col("model")).alias("b_model"),
        ).alias("e"),
    )
    from_feed = _winning_updates(updates).select(
        "wireless_number",
        F.struct(
            F.lit(True).alias("has_update"),
            F.col("updated_at"),
            F.col("is_delete"),
            F.col("model").alias("u_model"),
            F.col("created_at").alias("u_created"),
            F.lit(None).cast("timestamp_ntz").alias("b_created"),
            F.lit(None).cast("string").alias("b_model"),
        ).alias("e"),
    )
    latest = from_register.unionByName(from_feed).groupBy("wireless_number").agg(F.max("e").alias("e"))
    upd = F.col("e.has_update")
    gone = F.col("e.is_delete")
    return latest.select(
        "wireless_number",
        F.when(gone, None).when(upd, F.col("e.u_created")).otherwise(F.col("e.b_created")).alias("created_at"),
        F.when(gone, None).when(upd, F.col("e.u_model")).otherwise(F.col("e.b_model")).alias("model"),
        F.when(upd, F.col("e.updated_at")).alias("updated_at"),
        gone.alias("deleted"),
    )


def merge_line_register(register: DataFrame, updates: DataFrame) -> DataFrame:
    """The line register after a change feed: inserted and replaced rows, deleted numbers removed.

    See ``register_state``; rerunning the same feed on the result changes
    nothing.
    """
    return register_state(register, updates).where(~F.col("deleted")).drop("deleted")


def line_model_history(attributes: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each line's attributes, from the register row and the feed's updates.

    Events are the register row (at its created_at) and each winning update
    (at its updated_at). Upserts and the register row open a version; a
    delete opens none; a version ends where the next event begins.
    """
    base = (
        attributes.groupBy("wireless_number")
        .agg(F.max(F.struct("created_at", "model")).alias("r"))
        .select(
            "wireless_number",
            F.col("r.created_at").alias("at"),
            F.lit(0).alias("kind_order"),
            F.lit(False).alias("is_delete"),
            F.col("r.created_at").alias("created_at"),
            F.col("r.model").alias("model"),
        )
    )
    changes = _winning_updates(updates).select(
        "wireless_number",
        F.col("updated_at").alias("at"),
        F.lit(1).alias("kind_order"),
        "is_delete",
        "created_at",
        "model",
    )
    w = Window.partitionBy("wireless_number").orderBy("at", "kind_order")
    events = base.unionByName(changes).withColumn("valid_to", F.lead("at").over(w))
    replaced = (F.col("kind_order") == 0) & F.col("at").eqNullSafe(F.col("valid_to"))  # by an update at the same time
    return events.where(~F.col("is_delete") & ~replaced).select(
        "wireless_number",
        F.col("at").alias("valid_from"),
        "valid_to",
        "created_at",
        "model",
        F.col("valid_to").isNull().alias("is_current"),
    )


def retention_cohorts(usage: DataFrame) -> DataFrame:
    """Lines grouped by their first billed month, and how many of them are billed in each later month.

    A line's months are gathered as a set of month numbers, which each task
    does for its own rows first, so repeated items never leave it. Every month
    up to the last one of any line gets a row, months without lines included.
    """
    date = cycle_date("rd_bill_cycle_date")
    month = F.year(date) * 12 + F.month(date) - 1
    billed = usage.where(F.col("rd_wireless_number").isNotNull() & date.isNotNull())
    lines = billed.groupBy("rd_wireless_number").agg(F.collect_set(month).alias("months"))
    active = lines.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("lines"))
    cohorts = counts.groupBy("cohort").agg(
        F.max_by("lines", -F.col("month")).alias("cohort_lines"),
        F.map_from_entries(F.collect_list(F.struct("month", "lines"))).alias("active"),
        F.max("month").alias("last"),
    )
    last = F.max("last").over(Window.partitionBy())  # one row per cohort
    grid = cohorts.withColumn("last", last).select("*", F.explode(F.sequence("cohort", "last")).alias("month"))
    active_lines = F.coalesce(F.col("active")[F.col("month")], F.lit(0))
    return grid.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("month_offset"),
        "cohort_lines",
        active_lines.alias("active_lines"),
        (active_lines / F.col("cohort_lines")).alias("retention"),
    )


def device_changes(versions: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each change of a line's device with the number and mean gigabytes of its cycles before and after.

    ``versions`` is the line_model_history, ``cycles`` the dated plan usage. Models
    that differ only in case and white space are one device. Versions that
    follow each other without a gap and with one device form a period; a
    cycle counts for the period that its date falls in.
    """
    w = Window.partitionBy("wireless_number").orderBy("valid_from")
    device = normalise_spaces("model")
    goes_on = F.lag("valid_to").over(w).eqNullSafe(F.col("valid_from")) & F.lag(device).over(w).eqNullSafe(device)
    numbered = versions.withColumn("starts", (~goes_on).cast("int")).withColumn("period", F.sum("starts").over(w))
    periods = numbered.groupBy("wireless_number", "period").agg(
        F.min("valid_from").alias("start"), F.max_by("valid_to", "valid_from").alias("end"),
        F.min_by("model", "valid_from").alias("first_model"), F.max_by("model", "valid_from").alias("last_model"),
    )
    used = cycles.where(F.col("cycle_date").isNotNull() & F.col("gigabytes").isNotNull()).select(
        "line_number", F.col("cycle_date").cast("timestamp_ntz").alias("at"), "gigabytes"
    )
    inside = (F.col("at") >= F.col("start")) & F.coalesce(F.col("at") < F.col("end"), F.lit(True))
    usage = periods.join(used, (F.col("wireless_number") == F.col("line_number")) & inside, "left").groupBy(*periods.columns).agg(
        F.count("gigabytes").alias("cycles"), F.avg("gigabytes").alias("mean")
    )
    by_start = Window.partitionBy("wireless_number").orderBy("start")
    before = lambda name: F.lag(name).over(by_start)
    changes = usage.select(
        F.col("wireless_number").alias("line_number"), F.col("start").alias("changed_at"), before("end").alias("ended_at"),
        before("last_model").alias("old_model"), F.col("first_model").alias("new_model"),
        before("cycles").alias("cycles_before"), before("mean").alias("gigabytes_before"),
        F.col("cycles").alias("cycles_after"), F.col("mean").alias("gigabytes_after"),
    )
    return changes.where("changed_at = ended_at AND old_model IS NOT NULL AND new_model IS NOT NULL").drop("ended_at")
