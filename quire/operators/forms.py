"""Saving back-office forms: judge each form, then apply the good ones to its table.

A batch has the outcome of saving its forms one by one, by ascending ``form_id``.
Which of several forms gets a value that must be unique is settled in rounds: a form
wins once no earlier undecided form wants any of its values, and what wants a value
of a winner is out. Chains of forms that wait for one another are short, so a few
rounds leave so few forms that one task can decide them in their order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import moment
from quire.operators.changes import with_new_ids
from quire.operators.spread import join_spread
from quire.operators.validation import PARENT_LINKS, UNIQUE_KEYS, field_rules

# Undecided forms that one task settles one after the other.
IN_ORDER = 100_000


def judge_forms(table: str, forms: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons`` (why a form is refused) and ``outcome`` to the forms of one table.

    ``forms`` has a unique positive ``form_id``, ``id`` (the row to update; null
    adds a row) and the table's other columns. A form is 'invalid' if a field
    breaks a rule or it names a row that isn't stored, else 'duplicate' if
    another row holds one of its unique values, be it stored or saved by an earlier
    form of the batch, else 'updated' or 'added'. A refused form holds nothing. A
    value that an edit gives up stays taken until the batch is saved.
    """
    breaches = [F.when(breach, F.lit(f"field:{field}:{rule}")) for field, rule, breach in field_rules()[table]]
    judged = forms.withColumn("__invalid", F.array_compact(F.array(*breaches)))
    named = [(column, parent) for child, column, parent in PARENT_LINKS if child == table] + [("id", table)]
    keys = [key for key in UNIQUE_KEYS[table] if key != "id"]
    spread, stored_taken = F.col("form_id"), []
    for column, parent in named:
        # Many forms may name one row, and all that add a row name none.
        there = stored[parent].where(F.col("id").isNotNull()).select(F.col("id").alias(column), F.lit(True).alias("__there")).distinct()
        absent = F.col("__there").isNull() & (F.lit(column != "id") | F.col("id").isNotNull())
        missing = F.when(absent, F.array(F.lit(f"missing:{column}"))).otherwise(F.array())
        judged = join_spread(judged, there, [column], spread).withColumn("__invalid", F.concat("__invalid", missing)).drop("__there")
    for key in keys:
        holders = stored[table].where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias(f"__first_{key}"), F.max("id").alias(f"__last_{key}"))
        judged = join_spread(judged, holders, [key], spread)
        first, last = F.col(f"__first_{key}"), F.col(f"__last_{key}")
        other = first.isNotNull() & (F.col("id").isNull() | (first != F.col("id")) | (last != F.col("id")))
        stored_taken.append(F.coalesce(other, F.lit(False)))
    if keys:
        judged = judged.checkpoint()
        good = (F.size("__invalid") == 0) & ~reduce(Column.__or__, stored_taken)
        winners = settle(judged.where(good).select("form_id", "id", *keys), keys)
    taken = []
    for key, by_stored in zip(keys, stored_taken):
        # A value has several winners only where they edit one row.
        held = winners.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct("form_id", "id")).alias(f"__held_{key}"))
        judged = join_spread(judged, held, [key], spread)
        by = F.col(f"__held_{key}")
        by_earlier = (by["form_id"] < F.col("form_id")) & ~F.coalesce(by["id"] == F.col("id"), F.lit(False))
        taken.append(F.when(by_stored | F.coalesce(by_earlier, F.lit(False)), F.lit(f"unique:{key}")))
    judged = judged.withColumn("__taken", F.array_compact(F.array(*taken)).cast("array<string>"))
    outcome = (
        F.when(F.size("__invalid") > 0, "invalid")
        .when(F.size("__taken") > 0, "duplicate")
        .when(F.col("id").isNull(), "added")
        .otherwise("updated")
    )
    return judged.select(*forms.columns, F.concat("__invalid", "__taken").alias("reasons"), outcome.alias("outcome"))


def settle(forms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The forms that get their unique values when all are saved by ascending ``form_id``.

    ``forms`` has ``form_id``, ``id`` (the row to edit, or null) and the ``keys``.
    Edits of one row don't compete with each other; null competes with nothing.
    """
    # Only the first of the forms that want the same in everything decides anything.
    waiting = forms.groupBy("id", *keys).agg(F.min("form_id").alias("form_id")).checkpoint()
    winners = []
    while waiting.count() > IN_ORDER:
        asked = F.size(F.array_compact(F.array(*[F.col(key).cast("string") for key in keys])))
        firsts = [
            waiting.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(F.struct(*waiting.columns), "form_id").alias("first")).select("first.*")
            for key in keys
        ]
        free = waiting.where(asked == 0)
        first_for_all = reduce(DataFrame.unionAll, [f.select(*waiting.columns) for f in firsts]).groupBy(*waiting.columns).count()
        won = first_for_all.where(F.col("count") == asked).drop("count").unionAll(free).checkpoint()
        rest = waiting.join(won.select("form_id"), "form_id", "left_anti").alias("rest")
        for key in keys:
            other = ~F.coalesce(F.col("rest.id") == F.col("won.id"), F.lit(False))
            rest = rest.join(won.alias("won"), (F.col(f"rest.{key}") == F.col(f"won.{key}")) & other, "left_anti").alias("rest")
        winners.append(won)
        waiting = rest.select(*waiting.columns).checkpoint()

    def in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for batch in batches:
            wins = []
            for number, row, *values in zip(batch["form_id"], batch["id"], *[batch[key] for key in keys]):
                claims = [(k, v) for k, v in enumerate(values) if not pd.isna(v)]
                own = ("new", number) if pd.isna(row) else ("edit", row)
                wins.append(all(held.get(claim, own) == own for claim in claims))
                if wins[-1]:
                    held.update(dict.fromkeys(claims, own))
            yield batch[wins]

    last = waiting.repartition(1).sortWithinPartitions("form_id").mapInPandas(in_order, waiting.schema)
    return reduce(DataFrame.unionAll, winners, last)


def apply_forms(judged: DataFrame, stored: DataFrame, now: datetime) -> DataFrame:
    """The table after saving: updated rows keep id and creation time, added ones get a new id and ``now``.

    Of several edits of one row the last one counts.
    """
    fixed = [c for c in ("id", "created_at") if c in stored.columns]
    content = [c for c in stored.columns if c not in fixed]
    edits = judged.where(F.col("outcome") == "updated").groupBy("id").agg(F.max_by(F.struct(*content), "form_id").alias("__new"))
    pick = lambda c: F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c)
    after = stored.join(edits, "id", "left").select(*[c if c in fixed else pick(c) for c in stored.columns])
    added = with_new_ids(judged.where(F.col("outcome") == "added"), stored, "form_id")
    if "created_at" in fixed:
        added = added.withColumn("created_at", moment(now))
    return after.unionByName(added.select(*stored.columns))
