"""PNG checks and thumbnail sizes on images the test builds itself."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quire.functions import png
from quire.operators import media


def make_png(w, h, color=2, filt=0, pixels=None):
    ch = {0: 1, 2: 3}[color]
    img = pixels if pixels is not None else (np.arange(w * h * ch) % 251).astype(np.uint8).reshape(h, w, ch)
    raw = b""
    prev = np.zeros(w * ch, np.int32)
    for y in range(h):
        row = img[y].reshape(-1).astype(np.int32)
        if filt == 2:
            data = ((row - prev) % 256).astype(np.uint8)
        elif filt == 1:
            left = np.concatenate([np.zeros(ch, np.int32), row[:-ch]])
            data = ((row - left) % 256).astype(np.uint8)
        elif filt in (3, 4):
            left, corner = (np.concatenate([np.zeros(ch, np.int32), x[:-ch]]) for x in (row, prev))
            guess = left + prev - corner
            order = np.stack([np.abs(guess - x) for x in (left, prev, corner)])
            paeth = np.choose(order.argmin(0), [left, prev, corner])
            data = ((row - (paeth if filt == 4 else (left + prev) // 2)) % 256).astype(np.uint8)
        else:
            data = row.astype(np.uint8)
        raw += bytes([filt]) + data.tobytes()
        prev = row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""), img


def test_read_and_decode():
    for filt in (0, 1, 2, 3, 4):
        blob, img = make_png(7, 5, 2, filt)
        p = png.read_png(blob)
        assert (p.width, p.height) == (7, 5)
        assert np.array_equal(png.decode_pixels(p), img)
    assert png.read_png(make_png(4, 4, filt=9)[0]) is None  # no such filter
    blob, _ = make_png(4, 4)
    assert png.read_png(blob[:-20]) is None  # truncated
    assert png.read_png(b"GIF89a" + blob[6:]) is None  # not a PNG
    broken = bytearray(blob)
    broken[40] ^= 0xFF  # corrupt a byte inside a chunk
    assert png.read_png(bytes(broken)) is None


def test_thumbnail_sizes(spark):
    cases = [(1201, 800, 1200, 800), (800, 1600, 1200, 800), (400, 200, 300, 300), (1, 5000, 1200, 800),
             (5000, 1, 300, 300), (1200, 800, 1200, 800), (3, 2, 300, 300), (3599, 1799, 1200, 800)]
    df = spark.createDataFrame(cases, "w int, h int, bw int, bh int")
    need, nw, nh = media.thumbnail_size(F.col("w"), F.col("h"), F.col("bw"), F.col("bh"))
    for r in df.select("*", need.alias("need"), nw.alias("nw"), nh.alias("nh")).collect():
        assert (r.nw, r.nh) == png.thumbnail_size(r.w, r.h, r.bw, r.bh)
        assert r.need == (r.w > r.bw or r.h > r.bh)
    assert png.thumbnail_size(1201, 800, 1200, 800) == (1200, 799)
    assert png.thumbnail_size(800, 1600, 1200, 800) == (400, 800)
    assert png.thumbnail_size(400, 200, 300, 300) == (300, 150)


def test_resize_flat_colour(spark):
    flat = np.full((40, 900, 3), 77, np.uint8)
    blob, _ = make_png(900, 40, 2, 1, flat)
    small = png.box_resize(png.decode_pixels(png.read_png(blob)), 300, 13)
    assert small.shape == (13, 300, 3) and int(small.min()) == 77 and int(small.max()) == 77


def test_images_are_resized_one_at_a_time():
    files = [make_png(6, 4)[0], b"no image", None]
    rows = {"path": ["a", "b", "c"], "new_width": [3, 3, 3], "new_height": [2, 2, 2], "content": files}
    found = list(media.resized_pixels(iter([pa.RecordBatch.from_pydict(rows)])))
    assert [x.num_rows for x in found] == [1, 1, 1]
    assert [(x["path"][0].as_py(), x["channels"][0].as_py(), len(x["pixels"][0].as_py() or b"")) for x in found] == [("a", 3, 18), ("b", None, 0), ("c", None, 0)]
