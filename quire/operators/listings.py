"""Back-office lists: pages in any order, and the figure beside every filter choice."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import moment
from quire.operators.feeds import ADMIN_PER_PAGE
from quire.operators.posts import distinct_posts
from quire.operators.ranking import position_in_order
from quire.operators.reports import DATE_CHOICES, date_preset_bounds
from quire.operators.search import terms_match

ANY, NO_DATE, HAS_DATE = "any", "no date", "has date"
PAGE_KEYS = ["table_name", "sort_by", "direction"]
FILTERS = ["status", "featured", "category", "active", "created_at", "published_at"]


def _sortable(column: str, kind: str) -> Column:
    """A value as text that sorts the way the values do."""
    c = F.col(column)
    if kind == "timestamp":
        c, kind = F.unix_micros(c), "bigint"
    if kind == "bigint":
        return F.lpad(F.hex(c.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return c.cast("string")


def list_pages(lists: dict[str, DataFrame], per_page: int = ADMIN_PER_PAGE) -> DataFrame:
    """Ids on each page of each list, sorted by every column but ``id`` in both directions.

    Null counts as smallest, false comes before true, text goes by code points,
    and ties are in descending ``id`` whatever the direction. All orders of all
    lists are numbered in one pass over ranges of rows, so neither a long list nor
    a deep page is the work of one task.
    """
    keyed = [
        rows.select(
            F.lit(name).alias("table_name"),
            "id",
            F.explode(F.array(*[F.struct(F.lit(c).alias("sort_by"), _sortable(c, kind).alias("key")) for c, kind in rows.dtypes if c != "id"])).alias("by"),
        ).select("table_name", "id", "by.*")
        for name, rows in lists.items()
    ]
    both = reduce(DataFrame.unionAll, keyed).withColumn("direction", F.explode(F.array(F.lit("asc"), F.lit("desc"))))
    up = F.when(F.col("direction") == "asc", F.col("key"))
    down = F.when(F.col("direction") == "desc", F.col("key"))
    placed = position_in_order(both, [up.asc_nulls_first(), down.desc_nulls_last(), F.col("id").desc()], by=PAGE_KEYS)
    page = (F.floor((F.col("position") - 1) / per_page) + 1).cast("int").alias("page")
    return placed.groupBy(*PAGE_KEYS, page).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "id"))), lambda x: x["id"]).alias("ids")
    )


def write_pages(pages: DataFrame, folder: str) -> None:
    """Store pages so that one can be read alone: a folder for each order, and in it files of consecutive pages."""
    dealt = pages.repartitionByRange(*PAGE_KEYS, "page").sortWithinPartitions(*PAGE_KEYS, "page")
    dealt.write.partitionBy(*PAGE_KEYS).option("parquet.block.size", 1 << 20).parquet(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages; a filter on list, order and page reads the file that holds it, and there only the part around it."""
    schema = "table_name string, sort_by string, direction string, page int, ids array<bigint>"
    return spark.read.schema(schema).parquet(folder).select(*PAGE_KEYS, "page", "ids")


def _date_choices(column: str, now: datetime, optional: bool) -> dict[str, Column]:
    c = F.col(column)
    bounds = {label: date_preset_bounds(preset, now) for label, preset in DATE_CHOICES.items()}
    choices = {label: (c >= moment(lo)) & (c < moment(hi)) for label, (lo, hi) in bounds.items()}
    return choices | ({NO_DATE: c.isNull(), HAS_DATE: c.isNotNull()} if optional else {})


def filter_counts(posts: DataFrame, comments: DataFrame, categories: DataFrame, searches: list[str], now: datetime) -> DataFrame:
    """Rows of each list for every search string and every combination of filter choices, 0 included.

    The figure beside another choice of a filter is the row in which only that
    choice is replaced. Each list is read once: its rows are counted by the searches
    they match and the choices they fit, which leaves few groups however long the
    list is, and only these are spread over the combinations.
    """
    flags = lambda column: {x: F.col(column).cast("string") == x for x in ("true", "false")}
    status = {x: F.col("status") == x for x in ("draft", "published")}
    own_category = F.array_compact(F.array(F.col("category_id").cast("string")))
    return (
        _counts("posts", posts, {
            "status": status, "featured": flags("featured"), "category": own_category,
            "created_at": _date_choices("created_at", now, False), "published_at": _date_choices("published_at", now, True),
        }, ("title", "content"), searches, categories)
        .unionByName(_counts("comments", comments, {"active": flags("active"), "created_at": _date_choices("created_at", now, False)}, ("name", "email", "content"), searches, None))
        .unionByName(_counts("categories", categories, {"created_at": _date_choices("created_at", now, False)}, ("name", "description"), searches, None))
    )


def _counts(
    name: str, rows: DataFrame, filters: dict[str, dict[str, Column] | Column], searched: tuple[str, ...], searches: list[str], categories: DataFrame | None
) -> DataFrame:
    keys = ["search", *FILTERS]
    fitting = lambda tests: F.array_compact(F.array(*[F.when(test, F.lit(x)) for x, test in tests.items()])).cast("array<string>")
    fits = {f: fitting(filters.get(f, {})) if isinstance(filters.get(f, {}), dict) else filters[f] for f in FILTERS}
    tagged = distinct_posts(rows.select("id", fitting({q: terms_match(q, searched) for q in searches}).alias("search"), *[c.alias(f) for f, c in fits.items()]))
    counted = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    every = rows.sparkSession.range(1).select(F.lit(ANY).alias("category"), F.lit(0).cast("long").alias("rows"))
    if categories is not None:
        every = every.unionByName(categories.select(F.col("id").cast("string").alias("category"), F.lit(0).cast("long").alias("rows")))
    every = every.withColumn("search", F.explode(F.array(*map(F.lit, searches))))
    counted = counted.withColumn("search", F.explode("search"))
    for f in FILTERS:
        counted = counted.withColumn(f, F.explode(F.concat(F.array(F.lit(ANY)), f)))
        if f != "category":
            every = every.withColumn(f, F.explode(F.array(*map(F.lit, [ANY, *filters.get(f, {})]))))
    sums = counted.groupBy(*keys).agg(F.sum("rows").alias("found"))
    return every.distinct().join(sums, keys, "left").select(F.lit(name).alias("table_name"), *keys, F.coalesce("found", "rows").alias("rows"))
