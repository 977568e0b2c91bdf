"""Pages that changes to posts and comments put out of date, found without rendering every page.

Lists are compared by the ids at each rank, and cards only where a post was
edited. Post pages are rendered, before and after, only for posts that an edit,
a moderated comment or a new list of related posts may have touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.feeds import RELATED_COUNT
from quire.operators.pages import card, card_texts, page_of, post_details, related_strips
from quire.operators.posts import visible_posts

LIST = ["kind", "list_key"]
# Up to so many ids are sent to every task; the posts and comments they pick are then filtered where they are stored.
FEW_IDS = 1_000_000


def _change(was: Column, is_: Column) -> Column:
    return F.when(~was, "added").when(~is_, "removed").otherwise("changed").alias("change")


def _any(condition: Column) -> Column:
    return F.bool_or(F.coalesce(condition, F.lit(False)))


def changed_cards(before: DataFrame, after: DataFrame, users: DataFrame, categories: DataFrame, edited: DataFrame) -> DataFrame:
    """``kind`` and ``id`` of the cards that look different after; only posts in ``edited`` are compared."""
    kinds = F.explode(F.array(*[F.lit(k) for k in ("home", "category", "search", "featured")])).alias("kind")

    def cards(posts: DataFrame, name: str) -> DataFrame:
        texts = card_texts(posts.join(edited, "id", "left_semi"), users, categories)
        return texts.select("*", kinds).select("kind", "id", card().alias(name))

    both = cards(before, "old").join(cards(after, "new"), ["kind", "id"])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("kind", "id")


def stale_lists(before: DataFrame, after: DataFrame, lists: DataFrame, cards: DataFrame) -> DataFrame:
    """Pages (``kind``, ``list_key``, ``page``, ``change``) that differ between two placements of posts.

    Every page shows how many there are, so a list that gains or loses a page is
    stale as a whole. An empty list has one page.
    """

    def ranked(placed: DataFrame, id_name: str, there: str) -> DataFrame:
        rows = lists.join(placed, LIST, "left")
        return rows.select(*LIST, F.coalesce("rank", F.lit(1)).alias("rank"), F.col("id").alias(id_name), F.lit(True).alias(there))

    changed = cards.select("kind", F.col("id").alias("new_id"), F.lit(True).alias("redrawn"))
    ranks = ranked(before, "old_id", "was").join(ranked(after, "new_id", "is"), [*LIST, "rank"], "full_outer")
    differs = ~F.col("old_id").eqNullSafe(F.col("new_id")) | F.coalesce("redrawn", F.lit(False))
    pages = ranks.join(changed, ["kind", "new_id"], "left").groupBy(*LIST, page_of("rank").alias("page")).agg(
        _any(F.col("was")).alias("was"), _any(F.col("is")).alias("is"), _any(differs).alias("differs")
    ).checkpoint()
    last = lambda side: F.max(F.when(F.col(side), F.col("page")))
    resized = pages.groupBy(*LIST).agg((last("was") != last("is")).alias("resized"))
    return pages.join(resized, LIST).where(F.col("differs") | F.col("resized")).select(
        *LIST, "page", _change(F.col("was"), F.col("is"))
    )


def compare_post_pages(
    before: dict[str, DataFrame], after: dict[str, DataFrame], users: DataFrame, categories: DataFrame, touched: DataFrame
) -> DataFrame:
    """The records of all post pages that may differ: ``slug``, ``id``, ``old`` and ``new``, null where there is none.

    ``before`` and ``after`` hold posts and comments; ``touched`` the ids of posts
    that were edited or had comments moderated. Posts that share a slug share a
    page, so they are all there if one is. A post without a slug has no page.
    """
    shown = lambda state: visible_posts(state["posts"], users, categories).where(F.col("slug").isNotNull())
    place = lambda state, name: shown(state).select("id", F.struct("slug", "category_id").alias(name))
    strips = [related_strips(state["posts"]).checkpoint() for state in (before, after)]
    differing = strips[0].withColumnRenamed("strip", "old").join(
        strips[1].withColumnRenamed("strip", "new"), "category_id", "full_outer"
    ).where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint()
    # The last place of a strip is seen only on the pages of the posts before it; all others show the first places.
    first = lambda name: F.slice(name, 1, RELATED_COUNT)
    moved = differing.where(~first("old").eqNullSafe(first("new"))).select("category_id")
    listed = differing.select(F.explode(F.array("old.id", "new.id")).alias("ids")).select(F.explode("ids").alias("id"))
    posts = place(before, "old").join(place(after, "new"), "id", "full_outer").checkpoint()
    gone_or_new = posts.where(F.col("old").isNull() | F.col("new").isNull())
    neighbours = [posts.join(moved, F.col(f"{side}.category_id") == moved["category_id"], "left_semi") for side in ("old", "new")]
    suspects = posts.join(touched.unionByName(listed), "id", "left_semi").unionByName(gone_or_new)
    for rows in neighbours:
        suspects = suspects.unionByName(rows)
    slugs = suspects.select(F.explode(F.array("old.slug", "new.slug")).alias("slug")).where(F.col("slug").isNotNull()).distinct().checkpoint()

    def records(state: dict[str, DataFrame], strips: DataFrame, name: str) -> DataFrame:
        wanted = shown(state).join(slugs, "slug", "left_semi").select("id", "slug").checkpoint()
        ids = wanted.select("id")
        only = F.broadcast(ids) if ids.count() <= FEW_IDS else ids
        found = post_details(state["posts"], users, categories, state["comments"], only, strips)
        return found.select("id", F.struct(*found.columns).alias(name)).join(wanted, "id")

    return records(before, strips[0], "old").join(records(after, strips[1], "new"), ["slug", "id"], "full_outer")


def stale_post_pages(compared: DataFrame) -> DataFrame:
    """Pages that differ, from the records of ``compare_post_pages``, listed like those of ``stale_lists``."""
    pages = compared.groupBy(F.col("slug").alias("list_key")).agg(
        _any(F.col("old").isNotNull()).alias("was"),
        _any(F.col("new").isNotNull()).alias("is"),
        _any(~F.col("old").eqNullSafe(F.col("new"))).alias("differs"),
    )
    return pages.where("differs").select(F.lit("post").alias("kind"), "list_key", F.lit(1).alias("page"), _change(F.col("was"), F.col("is")))
