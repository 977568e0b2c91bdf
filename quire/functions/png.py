"""PNG reading with zlib and NumPy, run inside Spark tasks on Arrow batches.

A file counts as readable only when it is a complete, valid PNG: the
signature, every chunk's CRC, an IHDR first, IDAT data that inflates to
exactly the expected size with a known filter on every line, and a closing IEND.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Allowed bit depths of each colour type.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


class PngHeader:
    __slots__ = ("width", "height", "depth", "color", "interlace", "palette", "data")

    def __init__(self, width, height, depth, color, interlace, palette, data):
        self.width, self.height, self.depth, self.color = width, height, depth, color
        self.interlace, self.palette, self.data = interlace, palette, data


def _row_bytes(width: int, depth: int, color: int) -> int:
    return (width * CHANNELS[color] * depth + 7) // 8


def _passes(width: int, height: int, interlace: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """x start, y start, x step, y step, width and height of each non-empty (sub)image."""
    for x0, y0, dx, dy in ADAM7 if interlace else [(0, 0, 1, 1)]:
        pw, ph = -((x0 - width) // dx), -((y0 - height) // dy)
        if pw > 0 and ph > 0:
            yield x0, y0, dx, dy, pw, ph


def _well_filtered(data: bytes, width: int, height: int, depth: int, color: int, interlace: int) -> bool:
    """Whether the scanlines fill ``data`` exactly and each names one of the five filters."""
    at = 0
    for *_, pw, ph in _passes(width, height, interlace):
        step = 1 + _row_bytes(pw, depth, color)
        kinds = data[at : at + ph * step : step]
        if len(kinds) < ph or max(kinds) > 4:
            return False
        at += ph * step
    return at == len(data)


def read_png(blob: bytes | None) -> PngHeader | None:
    """Parse and fully inflate a PNG; None unless it is complete and valid."""
    if blob is None or len(blob) < 8 or blob[:8] != SIGNATURE:
        return None
    pos, n = 8, len(blob)
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 12 <= n:
        (length,) = struct.unpack(">I", blob[pos : pos + 4])
        kind = blob[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > n:
            return None
        body = blob[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", blob[pos + 8 + length : end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            return None
        if header is None and kind != b"IHDR":
            return None
        if kind == b"IHDR":
            if length != 13 or header is not None:
                return None
            w, h, depth, color, comp, filt, inter = struct.unpack(">IIBBBBB", body)
            if w == 0 or h == 0 or color not in CHANNELS or depth not in DEPTHS[color] or comp or filt or inter > 1:
                return None
            header = (w, h, depth, color, inter)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3) if length % 3 == 0 else None
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended or not idat:
        return None
    w, h, depth, color, inter = header
    if color == 3 and palette is None:
        return None
    try:
        inflater = zlib.decompressobj()
        data = inflater.decompress(b"".join(idat))
        if not inflater.eof:
            return None
    except zlib.error:
        return None
    if not _well_filtered(data, w, h, depth, color, inter):
        return None
    return PngHeader(w, h, depth, color, inter, palette, data)


def _step_through(kind: int, line: bytes, above: bytes, bpp: int) -> bytearray:
    """Undo an 'Average' (3) or 'Paeth' (4) filter, whose bytes build on those to their left."""
    row = bytearray(bpp) + line
    above = bytes(bpp) + above
    if kind == 3:
        for i in range(bpp, len(row)):
            row[i] = row[i] + (row[i - bpp] + above[i] >> 1) & 255
    else:
        for i in range(bpp, len(row)):
            left, up, corner = row[i - bpp], above[i], above[i - bpp]
            to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
            near = left if to_left <= to_up and to_left <= to_corner else up if to_up <= to_corner else corner
            row[i] = row[i] + near & 255
    return row[bpp:]


def _unfilter(raw: np.ndarray, rows: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters of one (sub)image."""
    lines = raw.reshape(rows, row_bytes + 1)
    out, above = np.empty((rows, row_bytes), np.uint8), np.zeros(row_bytes, np.uint8)
    for y, kind in enumerate(lines[:, 0].tolist()):
        line = lines[y, 1:]
        if kind == 0:
            out[y] = line
        elif kind == 1:
            columns = np.pad(line, (0, -row_bytes % bpp)).reshape(-1, bpp)
            out[y] = np.cumsum(columns, axis=0, dtype=np.uint8).reshape(-1)[:row_bytes]
        elif kind == 2:
            np.add(line, above, out=out[y])
        else:
            out[y] = np.frombuffer(_step_through(kind, line.tobytes(), above.tobytes(), bpp), np.uint8)
        above = out[y]
    return out


def _samples(lines: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Scanline bytes to an (h, w, channels) uint8 array (16-bit keeps the high byte)."""
    h = lines.shape[0]
    if depth == 8:
        return lines[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return lines[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(lines, axis=1)[:, : width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    vals = (bits * weights).sum(axis=2).astype(np.uint8)
    return vals.reshape(h, width, 1)


def decode_pixels(png: PngHeader) -> np.ndarray:
    """Pixels as an (h, w, c) uint8 array: c is 1 (grey), 2, 3 (RGB) or 4 (RGBA)."""
    w, h, depth, color = png.width, png.height, png.depth, png.color
    ch = CHANNELS[color]
    bpp = max(1, ch * depth // 8)
    raw = np.frombuffer(png.data, dtype=np.uint8)
    img, pos = np.zeros((h, w, ch), dtype=np.uint8), 0
    for x0, y0, dx, dy, pw, ph in _passes(w, h, png.interlace):
        row = _row_bytes(pw, depth, color)
        size = ph * (1 + row)
        img[y0::dy, x0::dx] = _samples(_unfilter(raw[pos : pos + size], ph, row, bpp), pw, depth, ch)
        pos += size
    if color == 0 and depth < 8:
        img = (img.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if color == 3:
        idx = np.minimum(img[..., 0], len(png.palette) - 1)
        img = png.palette[idx]
    return img


def thumbnail_size(w: int, h: int, bw: int, bh: int) -> tuple[int, int]:
    """Size that fits (bw, bh), keeps the aspect ratio and never enlarges.

    The free side is the floor or the ceiling of its exact value, whichever
    keeps the ratio closer (floor on ties), and at least 1.
    """
    if w <= bw and h <= bh:
        return w, h
    r = w / h
    if bw / bh >= r:
        exact = bh * r
        lo, hi = max(1, int(exact // 1)), max(1, -int(-exact // 1))
        nw = lo if abs(lo / bh - r) <= abs(hi / bh - r) else hi
        return nw, bh
    exact = bw / r
    lo, hi = max(1, int(exact // 1)), max(1, -int(-exact // 1))
    nh = lo if abs(bw / lo - r) <= abs(bw / hi - r) else hi
    return bw, nh


def box_resize(img: np.ndarray, nw: int, nh: int) -> np.ndarray:
    """Downscale by averaging the source pixels that fall in each target pixel."""
    h, w = img.shape[:2]
    ys = (np.arange(nh + 1) * h) // nh
    xs = (np.arange(nw + 1) * w) // nw
    # Rows first, one vector sum per target row, then the (smaller) columns.
    acc = np.stack([img[ys[i] : ys[i + 1]].sum(axis=0, dtype=np.uint64) for i in range(nh)])
    acc = np.add.reduceat(acc, xs[:-1], axis=1)
    counts = np.outer(np.diff(ys), np.diff(xs))[..., None].astype(np.uint64)
    return ((acc * 2 + counts) // (counts * 2)).astype(np.uint8)
