"""Repairs of bill items that are written in other ways than the rest.

Each column has one rule, which turns a value into the usual form if it means
the same, and leaves it alone otherwise. Repaired values are left alone too, so
repairing twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.columns import cycle_date, normalise_spaces, parse_amount
from meterlens.operators.cycles import PLAN_ITEM
from meterlens.operators.integrity import equal_rows_together
from meterlens.tables import USAGE_ITEMS

MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

_SHORT = "|".join(m[:3] for m in MONTHS)
#: Cycle texts that are dates: pattern, and the groups with month, day and year.
CYCLE_FORMS = (
    (rf"(?i)^\s*({_SHORT}|{'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})\s*\z", (1, 2, 3)),
    (rf"(?i)^\s*([0-9]{{1,2}}) ({_SHORT}) ([0-9]{{4}})\s*\z", (2, 1, 3)),
    (r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{1,2})\s*\z", (2, 3, 1)),
)

#: A plain decimal, perhaps with grouped thousands and a unit.
AMOUNT_FORM = r"^\s*([+-]?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*(?:GB)?\s*\z"


def repaired_cycle(text: Column) -> Column:
    """A date in one of the known forms as 'Mon d, yyyy', anything else as it is."""
    names = F.array(*(F.lit(m[:3]) for m in MONTHS))
    found = text
    for pattern, groups in CYCLE_FORMS:
        month, day, year = (F.regexp_extract(text, pattern, g) for g in groups)
        by_name = F.array_position(names, F.initcap(F.substring(month, 1, 3)))
        number = F.when(by_name > 0, by_name).otherwise(month.try_cast("long"))
        date = F.concat_ws("-", year, F.lpad(number.cast("string"), 2, "0"), F.lpad(day, 2, "0")).try_cast("date")
        written = F.concat(F.get(names, number - 1), F.lit(" "), day.try_cast("int").cast("string"), F.lit(", "), year)
        found = F.when(text.rlike(pattern) & date.isNotNull(), written).otherwise(found)
    return found


def repaired_date(text: Column) -> Column:
    """A date written 'mm/dd/yyyy' as 'yyyy-mm-dd', anything else as it is."""
    date = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & date.try_cast("date").isNotNull(), date).otherwise(text)


def repaired_amount(text: Column) -> Column:
    """A plain decimal without white space, unit and grouping commas, anything else as it is."""
    number = F.replace(F.regexp_extract(text, AMOUNT_FORM, 1), F.lit(","), F.lit(""))
    return F.when(text.rlike(AMOUNT_FORM), number).otherwise(text)


def repaired_description(text: Column, item: str = PLAN_ITEM) -> Column:
    """The item's exact description where only case and white space differ."""
    return F.when(normalise_spaces(text) == " ".join(item.lower().split()), item).otherwise(text)


RULES = {
    "general_id": F.lower,
    "rd_bill_cycle_date": repaired_cycle,
    "rd_date": repaired_date,
    "rd_item_description": repaired_description,
    "rd_used": repaired_amount,
}


def repair_usage(usage: DataFrame) -> DataFrame:
    """Every different usage item once, its values repaired; items that become equal only by that stay apart."""
    items = equal_rows_together(usage).distinct()
    return items.select(*(RULES[c](F.col(c)).alias(c) if c in RULES else F.col(c) for c in items.columns))


def repairs(usage: DataFrame) -> DataFrame:
    """One row per changed value of ``repair_usage``: the item as it was found, column_name, old_value and new_value.

    Only items with something to change are compared with each other.
    """
    changes = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), rule(F.col(c)).alias("new_value")) for c, rule in RULES.items()
    ]
    found = usage.select(*USAGE_ITEMS.fieldNames(), F.filter(F.array(*changes), lambda c: c["old_value"] != c["new_value"]).alias("changes"))
    changed = found.where(F.size("changes") > 0).dropDuplicates(USAGE_ITEMS.fieldNames())
    return changed.select(*USAGE_ITEMS.fieldNames(), F.explode("changes").alias("c")).select(*USAGE_ITEMS.fieldNames(), "c.*")


def unreadable_items(repaired: DataFrame, item: str = PLAN_ITEM) -> DataFrame:
    """Repaired plan items that still have no readable amount or cycle, and which of them."""
    problems = F.array_compact(F.array(
        F.when(parse_amount("rd_used").isNull(), "amount"), F.when(cycle_date("rd_bill_cycle_date").isNull(), "cycle")
    ))
    plan = repaired.where(F.col("rd_item_description") == item).withColumn("unreadable", problems)
    return plan.where(F.size("unreadable") > 0)
