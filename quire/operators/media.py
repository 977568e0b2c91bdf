"""Image jobs over the media table: decode check, thumbnail plan and resizing.

Only the decode runs in Python, one file after the other, so that a worker never
holds the pixels of many; sizes and statuses are column expressions, and files are
decoded once however many owners share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.png import box_resize, decode_pixels, read_png
from quire.operators.posts import distinct_posts

# Thumbnail boxes (width, height): post images and profile avatars.
POST_BOX = (1200, 800)
AVATAR_BOX = (300, 300)
# Path prefixes of the two media folders.
POST_DIR, AVATAR_DIR = "blog_images/", "avatars/"


def png_info(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Readability and decoded size of each file (null size when unreadable)."""
    for batch in batches:
        ok, sizes = [], []
        for blob in batch["content"]:
            png = read_png(blob.as_py())
            ok.append(png is not None)
            sizes.append((png.width, png.height) if png else (None, None))
        sides = [pa.array([size[side] for size in sizes], pa.int32()) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch["path"], pa.array(ok, pa.bool_()), *sides], ["path", "readable", "width", "height"])


def spread(df: DataFrame, key: str = "path") -> DataFrame:
    """Hash-spread rows over all shuffle partitions before CPU-heavy decoding.

    A media table stored as few large files would otherwise decode in as many
    tasks as it has files. The number is given, so that adaptive execution does
    not merge small partitions that take long.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def decoded(media_files: DataFrame) -> DataFrame:
    """path, readable, width, height for every media file (decoded once per path)."""
    files = spread(media_files.select("path", "content"))
    return files.mapInArrow(png_info, "path string, readable boolean, width int, height int")


def _closer(lo: Column, hi: Column, err_lo: Column, err_hi: Column) -> Column:
    return F.when(err_lo <= err_hi, lo).otherwise(hi)


def thumbnail_size(w: Column, h: Column, bw: Column, bh: Column) -> tuple[Column, Column, Column]:
    """(needs_resize, new_width, new_height) that fit the box and keep the ratio.

    The free side is the floor or ceiling of its exact size, whichever keeps
    the ratio closer (floor on ties), and at least 1; nothing is enlarged.
    """
    wd, hd = w.cast("double"), h.cast("double")
    r = wd / hd
    fits = (w <= bw) & (h <= bh)
    wide_box = bw.cast("double") / bh.cast("double") >= r
    ex_w = bh * r
    w_lo, w_hi = F.greatest(F.lit(1), F.floor(ex_w)), F.greatest(F.lit(1), F.ceil(ex_w))
    new_w_free = _closer(w_lo, w_hi, F.abs(w_lo / bh - r), F.abs(w_hi / bh - r))
    ex_h = bw / r
    h_lo, h_hi = F.greatest(F.lit(1), F.floor(ex_h)), F.greatest(F.lit(1), F.ceil(ex_h))
    new_h_free = _closer(h_lo, h_hi, F.abs(bw / h_lo - r), F.abs(bw / h_hi - r))
    nw = F.when(fits, w).when(wide_box, new_w_free).otherwise(bw)
    nh = F.when(fits, h).when(wide_box, bh).otherwise(new_h_free)
    return ~fits, nw.cast("int"), nh.cast("int")


def media_kind(path: Column) -> Column:
    return F.when(path.startswith(POST_DIR), "post").when(path.startswith(AVATAR_DIR), "avatar")


def plan_thumbnails(media_files: DataFrame) -> DataFrame:
    """Every readable post image or avatar with its thumbnail plan."""
    info = decoded(media_files).withColumn("kind", media_kind(F.col("path")))
    info = info.where(F.col("readable") & F.col("kind").isNotNull())
    bw = F.when(F.col("kind") == "post", POST_BOX[0]).otherwise(AVATAR_BOX[0])
    bh = F.when(F.col("kind") == "post", POST_BOX[1]).otherwise(AVATAR_BOX[1])
    need, nw, nh = thumbnail_size(F.col("width"), F.col("height"), bw, bh)
    return info.select("path", "kind", "width", "height", need.alias("needs_resize"), nw.alias("new_width"), nh.alias("new_height"))


def image_owners(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(owner, owner_id, path) for each post image and avatar that is set."""
    p = distinct_posts(posts).where(F.col("featured_image").isNotNull() & (F.col("featured_image") != ""))
    a = profiles.where(F.col("avatar").isNotNull() & (F.col("avatar") != ""))
    return p.select(F.lit("post").alias("owner"), F.col("id").alias("owner_id"), F.col("featured_image").alias("path")).unionByName(
        a.select(F.lit("profile").alias("owner"), F.col("id").alias("owner_id"), F.col("avatar").alias("path"))
    )


def process_media(posts: DataFrame, profiles: DataFrame, media_files: DataFrame) -> DataFrame:
    """Each owner's image resolved: missing, unreadable, kept or resized, with sizes."""
    owners = image_owners(posts, profiles)
    info = decoded(media_files)
    j = owners.join(info, "path", "left")
    bw = F.when(F.col("owner") == "post", POST_BOX[0]).otherwise(AVATAR_BOX[0])
    bh = F.when(F.col("owner") == "post", POST_BOX[1]).otherwise(AVATAR_BOX[1])
    need, nw, nh = thumbnail_size(F.col("width"), F.col("height"), bw, bh)
    status = (
        F.when(F.col("readable").isNull(), "missing")
        .when(~F.col("readable"), "unreadable")
        .when(need, "resized")
        .otherwise("kept")
    )
    return j.select(
        "owner", "owner_id", "path", status.alias("status"), "width", "height",
        F.when(F.col("readable"), nw).alias("new_width"), F.when(F.col("readable"), nh).alias("new_height"),
    )


def resized_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` by ``channels`` and ``pixels``: decoded, box-averaged down to the new size, as raw interleaved bytes.

    Pixels take far more room than their file, so each image is handed on by itself.
    """
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            png = read_png(row["content"][0].as_py())
            img = decode_pixels(png) if png is not None else None
            small = None if img is None else box_resize(img, row["new_width"][0].as_py(), row["new_height"][0].as_py())
            channels, pixels = (None, None) if small is None else (small.shape[2], np.ascontiguousarray(small).tobytes())
            kept = [name for name in batch.schema.names if name != "content"]
            yield pa.RecordBatch.from_arrays(
                [*[row[name] for name in kept], pa.array([channels], pa.int32()), pa.array([pixels], pa.binary())], [*kept, "channels", "pixels"]
            )


def resize_images(
    posts: DataFrame, profiles: DataFrame, media_files: DataFrame, resolved: DataFrame | None = None
) -> DataFrame:
    """Pixel table of every image larger than its owner's box; originals stay as they are.

    One row per (path, target size): owners sharing a file and box share a row,
    and only flagged files travel to the Python worker. ``resolved`` is the
    output of ``process_media`` when the caller already has it.
    """
    resolved = resolved if resolved is not None else process_media(posts, profiles, media_files)
    plans = (
        resolved
        .where(F.col("status") == "resized")
        .select("path", "width", "height", "new_width", "new_height")
        .distinct()
    )
    files = spread(plans.join(media_files.select("path", "content"), "path"))
    return files.select("path", "width", "height", "new_width", "new_height", "content").mapInArrow(
        resized_pixels, "path string, width int, height int, new_width int, new_height int, channels int, pixels binary"
    )


def unused_media_files(media_files: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Files no post image and no avatar refers to (exact path match, drafts included)."""
    used = posts.select(F.col("featured_image").alias("path")).unionByName(profiles.select(F.col("avatar").alias("path")))
    used = used.where(F.col("path").isNotNull()).distinct()
    return media_files.join(used, "path", "left_anti").select("path", "length", "modification_time")
